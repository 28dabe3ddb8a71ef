"""Synthetic input tables with many edge-case values, ties and duplicates."""

from __future__ import annotations

import ipaddress
import json
import random
from datetime import datetime, timedelta
from functools import cache

from logloom.schemas import ACCESS_LOGS
from tests.support import at, make_request

HOT_IP_ADDRESS = "10.0.0.1"
IP_ADDRESSES = [
    "10.0.0.2",
    "10.0.0.255",
    "10.0.1.0",
    "10.1.2.3",
    "0.0.0.0",
    "255.255.255.255",
    "192.0.2.7",
    "10.0.0.01",
    "10.0.0.256",
    " 10.0.0.2",
    "10.0.0.2\n",
    "10.0.0.2:80",
    "2001:db8::1",
    "١٠.0.0.2",
    "～",
    "\U0001f600",
    "",
    None,
]
ENDPOINTS = [
    "/",
    "/catalog",
    "/basket",
    "/basket/pay",
    "/basket/receipt",
    "/api",
    "/api/",
    "/api/items/7",
    "/v1/api/x",
    "/API/x",
    "/admin",
    "/administrator",
    "/admin ",
    "/1/22/x3/4",
    "12",
    "/a/٣",
    "/a/5\n",
    "//5/",
    "/a?next=/5",
    "/a#5?x",
    "?q",
    "/100%_",
    "/100xy",
    "/café",
    "/café",
    "/long/" + "9/" * 4000,
    "",
    None,
]
USER_AGENTS = [
    "Browser/1.0",
    "Browser/1.0",
    "SomeBot/2",
    "somebot/2",
    "  Padded Bot",
    "\tTab/1",
    "/slash",
    " ",
    'a"b\nc',
    "",
    None,
]
COUNTRIES = ["CA", "CA", "ca", "NA", "", None]
STATUS_CODES = [200] * 12 + [-1, 0, 201, 299, 300, 399, 400, 404, 499, 500, 999, None]
RESPONSE_TIMES_MS = [100] * 6 + [
    -1,
    0,
    49,
    50,
    499,
    500,
    1999,
    2000,
    2001,
    6000,
    6001,
    10_000,
    60_000,
    None,
]
SIZES = [0, -1, 1, 1, 1000, 2**31 - 1, None]

# Hours around year end, a week apart, at New York's DST gap and overlap, and around the Unix epoch.
BUSY_HOURS = [
    datetime(2024, 12, 24, 23),
    datetime(2024, 12, 31, 23),
    datetime(2025, 3, 9, 1),
    datetime(2024, 11, 3, 0),
    datetime(1969, 12, 31, 23),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "bad",
    "2024-02-30 10:00:00",
    "2024-12-01",
    "2024-12-01 24:00:00",
    "2024-12-01 10:00:60",
    "2024-12-01T10:00:00",
    " 2024-12-01 10:00:00",
    "2024-12-01 10:00:00\n",
    "2024-12-01 10:00:00.5",
    "2024-1-2 10:00:00",
    "0000-01-01 00:00:00",
    "٢٠٢٤-12-01 10:00:00",
]

_TIMESTAMP_JSON_FIELD = '"timestamp":"2024-12-01 10:00:00"'
# Synthetic JSON lines that are deliberately malformed or unusual.
EDGE_CASE_LINES = [
    "",
    "  ",
    "plain text",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    " {} ",
    "[{}]",
    "{}{}",
    "{} x",
    "{},",
    '{},"seal":1',
    '{},"line":{}',
    "{'endpoint':'/'}",
    "{endpoint:1}",
    '{"a":1,}',
    '{"a":NaN}',
    '{"a":01}',
    '{"a":"tab\there"}',
    '{"a":"\\x"}',
    '{"a":1}//',
    '{"endpoint":"cut',
    '{"endpoint":"cut\\',
    '{"":1,"~":"~","a.b":[1,{"c":"d"}]}',
    '{"a":1.0,"b":1e2,"c":-0,"d":12345678901234567890,"e":true,"f":null,"g":"1"}',
    '{"a":1,"a":"x"}',
    "{\n" + _TIMESTAMP_JSON_FIELD + "\r\n}",
    "junk\n{" + _TIMESTAMP_JSON_FIELD + "}",
    "{" + _TIMESTAMP_JSON_FIELD + "\r}\r",
    *(
        "{" + _TIMESTAMP_JSON_FIELD + "," + fields + "}"
        for fields in (
            '"status_code":"200"',
            '"status_code":200.0',
            '"status_code":2e2',
            '"status_code":true',
            '"status_code":""',
            '"status_code":[200]',
            '"status_code":2147483647',
            '"status_code":2147483648',
            '"status_code":null',
            '"response_time_ms":-2147483648',
            '"response_time_ms":-2147483649',
            '"Status_Code":"x"',
            '"status_code":"x","status_code":201',
            '"status_code":201,"status_code":"x"',
            '"timestamp":null',
            '"timestamp":1733047200',
            '"inner":{"status_code":"x","a":1,"a":2}',
            '"status\\u005fcode":404',
            '"endpoint":12',
            '"endpoint":1.5',
            '"endpoint":false',
            '"endpoint":["~a",{"b":"c\\"d"}]',
            '"endpoint":""',
            '"endpoint":"~/\\u811a\\ud83d\\ude00 \\"q\\" \\\\ \\/ \\n$1"',
            '"user_agent":" 脚Bot\u2028"',
        )
    ),
]


def _generate_random_requests(rng: random.Random, n_rows: int) -> list[dict]:
    def random_timestamp() -> datetime | None:
        step = rng.choice([10, 60, 300, 1800])
        offset = timedelta(
            seconds=rng.randrange(0, 7201, step),
            microseconds=rng.choice([0, 0, 0, 1, -1, 500_000]),
        )
        return rng.choice(BUSY_HOURS) + offset if rng.random() > 0.01 else None

    return [
        make_request(
            log_id=f"n{rng.randrange(4 * n_rows)}",
            ip_address=(
                HOT_IP_ADDRESS if rng.random() < 1 / 3 else rng.choice(IP_ADDRESSES)
            ),
            timestamp=random_timestamp(),
            endpoint=rng.choice(ENDPOINTS[:5] if rng.random() < 0.5 else ENDPOINTS),
            status_code=rng.choice(STATUS_CODES) if rng.random() < 0.4 else 200,
            response_time_ms=rng.choice(RESPONSE_TIMES_MS),
            user_agent=rng.choice(USER_AGENTS),
            country=rng.choice(COUNTRIES),
            bytes_sent=rng.choice(SIZES),
        )
        for _ in range(n_rows)
    ]


def _generate_abusive_requests(rng: random.Random) -> list[dict]:
    login_attempts = [
        make_request(
            ip_address=f"guesser-{interval}",
            timestamp=at(rng.randrange(400) * interval),
            endpoint="/signin",
            status_code=401 if rng.random() < 0.9 else rng.choice([200, 500, None]),
        )
        for interval in (1, 3, 60)
        for _ in range(400)
    ]
    probes = [
        make_request(
            ip_address=f"scanner-{rng.randrange(150)}",
            endpoint=f"/probe/{path_id}",
            status_code=status,
        )
        for path_id in range(40)
        for status in [404] * rng.choice([1, 2, 2, 2, 3, 10, 11, 12])
        + [rng.choice([404, 404, 403, None, 399])]
    ]
    return [
        *login_attempts,
        *probes,
        make_request(timestamp=at(days=7), response_time_ms=2**31 - 1, country=" é/%"),
    ]


def _generate_deliveries(rng: random.Random, web_logs: list[dict]) -> list[dict]:
    rows = _generate_random_requests(rng, 900) + rng.sample(web_logs, 100)
    delivery_ids = rng.sample(range(10 * len(rows)), len(rows))
    delays = [0, 0, 1, 60, 60.000001, 3600, 3600.000001, -0.000001, -3600, -3601]
    arrivals = [
        (row["timestamp"] or BUSY_HOURS[0]) + timedelta(seconds=rng.choice(delays))
        for row in rows
    ]
    allowed_dates = (
        BUSY_HOURS[1].date(),
        BUSY_HOURS[1].date() + timedelta(days=1),
        BUSY_HOURS[2].date(),
    )
    return [
        row
        | {
            "delivery_id": delivery_id,
            "received_at": (
                arrival if arrival.date() in allowed_dates else BUSY_HOURS[2]
            ),
        }
        for row, delivery_id, arrival in zip(rows, delivery_ids, arrivals)
    ]


def _generate_access_logs(rng: random.Random, web_logs: list[dict]) -> list[dict]:
    def format_time(timestamp: datetime | None) -> str | None:
        is_valid = (
            timestamp is not None and timestamp.month != 11 and rng.random() > 0.03
        )
        return (
            timestamp.isoformat(" ", "seconds")
            if is_valid
            else rng.choice(INVALID_TIMESTAMPS)
        )

    rows = [row for row in web_logs for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))]
    return [
        {col: row[col] for col in ACCESS_LOGS.names}
        | {"timestamp": format_time(row["timestamp"])}
        for row in rows
    ]


def _generate_raw_lines(rng: random.Random, access_logs: list[dict]) -> list[dict]:
    paths = [
        "logs/year=2024/month=12/a.json",
        "logs/year=2024/month=12/é/b",
        "logs/year=2024/month=120/c",
        "other",
        "",
    ]
    paths += [
        "logs/year=2024/month=12/_a:[1] %41.gz",
        "logs/year=é+1/month=01/.json",
        "../outside.json",
    ]
    lines = [
        (rng.choice(paths), json.dumps(row, ensure_ascii=rng.random() < 0.5))
        for row in access_logs[:300]
    ]
    lines += [(paths[0], line) for line in EDGE_CASE_LINES] + [("only-bad.json", "?")]
    return [
        {"line_id": n, "file_path": path, "raw_line": line}
        for n, (path, line) in enumerate(lines)
    ]


def _generate_networks() -> list[dict]:
    base = int(ipaddress.ip_address("10.0.0.0"))
    ranges = [
        (base, base + 2**24 - 1),
        (base, base + 255),
        (base, base + 255),
        (base + 1, base + 256),
        (base + 2, base + 2),
        (base + 255, base + 256),
        (base + 9, base),
        (-5, 0),
        (2**32 - 70_000, 2**40),
        (2**33, 2**34),
    ]
    return [
        {
            "network_id": 50 - n,
            "range_start": start,
            "range_end": end,
            "network_name": f"net {n % 3}",
        }
        for n, (start, end) in enumerate(ranges)
    ]


def _generate_referrers(rng: random.Random, web_logs: list[dict]) -> list[dict]:
    referrers = [
        "https://rentwick.example/",
        "http://WWW.Rentwick.example:80",
        "https://notrentwick.example",
        "https://a.example#top",
        "https://É.example/",
        " https://padded.example",
        "https://b.example\n",
        "https:///x",
        "HTTP://A.example?q",
        "ftp://c.example",
        "-",
        "",
        None,
    ]
    log_ids = [row["log_id"] for row in rng.choices(web_logs, k=2500)] + ["unknown"]
    referral_ids = rng.sample(range(10 * len(log_ids)), len(log_ids))
    return [
        {"referral_id": n, "log_id": log_id, "referrer": rng.choice(referrers)}
        for n, log_id in zip(referral_ids, log_ids)
    ]


@cache
def build(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    web_logs = _generate_random_requests(rng, 4000) + _generate_abusive_requests(rng)
    web_logs += rng.choices(web_logs, k=300)
    rng.shuffle(web_logs)
    access_logs = _generate_access_logs(rng, web_logs)
    routes = {
        "/api": None,
        "/api/": 500,
        "/basket": 100,
        "/basket/pay": 2000,
        "/100%_": 0,
        "/café": 1,
        "/unused": 5,
    }
    objectives = [
        ("/api", 9000),
        ("/api", 9950),
        ("/bas", 9990),
        ("/bas", None),
        ("/caf", 10_000),
        ("unrouted", 1),
    ]
    return {
        "web_logs": web_logs,
        "access_logs": access_logs,
        "log_deliveries": _generate_deliveries(rng, web_logs),
        "log_lines": _generate_raw_lines(rng, access_logs),
        "ip_reviews": [
            {
                "review_id": n,
                "ip_address": f"scanner-{n % 9}",
                "reviewed_at": at(days=n),
                "is_abusive": is_abusive,
            }
            for n, is_abusive in enumerate(rng.choices([True, False, None], k=45))
        ],
        "ip_networks": _generate_networks(),
        "site_routes": [
            {"path_prefix": path, "service": path[:4], "slo_ms": slo}
            for path, slo in routes.items()
        ],
        "log_referrers": _generate_referrers(rng, web_logs),
        "service_objectives": [
            {"objective_id": n, "service": service, "availability_bp": bp}
            for n, (service, bp) in enumerate(objectives)
        ],
    }
