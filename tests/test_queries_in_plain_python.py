"""Test queries on edge-case tables against pure Python references that share no logic with the Spark or SQL versions."""

from __future__ import annotations

import ipaddress
import random
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, groupby, pairwise, product
from types import SimpleNamespace
from urllib.parse import unquote

import numpy as np
import pyarrow.parquet as pq
import pytest

from logloom import schemas
from logloom.cli import all_queries
from logloom.operators import acquisition, caching, spikes
from tests import awkward_tables
from tests.support import assert_same_rows, at, make_request, make_silver_df

TABLES = {
    name: [
        SimpleNamespace(
            **{column: row.get(column) for column in schemas.TABLES[name].names}
        )
        for row in rows
    ]
    for name, rows in awkward_tables.build().items()
}

EXPECTED = {}


def expected(function):
    """Register a generator that yields the expected rows for the query of the same name."""
    EXPECTED[function.__name__] = function
    return function


def bucketize(value: int | None, bounds: list[int], labels: list[str]) -> str:
    return labels[-1 if value is None else sum(value >= bound for bound in bounds)]


def enriched(row: dict) -> SimpleNamespace:
    endpoint = row["endpoint"]
    derived_fields = {
        "country": row["country"] or None,
        "date": row["timestamp"].date(),
        "visitor": (row["ip_address"], row["user_agent"]),
        "kind": (
            "API"
            if endpoint[:5] == "/api/"
            else "ADMIN" if endpoint[:6] == "/admin" else "WEB"
        ),
        "outcome": bucketize(
            row["status_code"],
            [300, 400, 500],
            ["SUCCESS", "REDIRECT", "CLIENT_ERROR", "SERVER_ERROR"],
        ),
        "speed": bucketize(
            row["response_time_ms"], [500, 2000], ["FAST", "NORMAL", "SLOW"]
        ),
    }
    return SimpleNamespace(**row | derived_fields)


RAW_WEB_LOGS = TABLES["web_logs"]
REQUESTS = [
    enriched(vars(row))
    for row in RAW_WEB_LOGS
    if None not in (row.timestamp, row.ip_address, row.endpoint)
]


def groups(key, rows=REQUESTS):
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[key(row)].append(row)
    return rows_by_key.items()


def values(rows, column: str) -> list:
    return [value for row in rows if (value := getattr(row, column)) is not None]


def mean_response_time_ms(rows) -> float | None:
    return (
        statistics.fmean(latencies)
        if (latencies := values(rows, "response_time_ms"))
        else None
    )


def total_bytes(rows) -> int | None:
    return sum(byte_counts) if (byte_counts := values(rows, "bytes_sent")) else None


def count_with_outcomes(rows, *outcomes: str) -> int:
    return sum(row.outcome in outcomes for row in rows)


def addresses(rows) -> set[str]:
    return {row.ip_address for row in rows}


def nulls_last_sort_key(*fields) -> list[tuple]:
    return [(field is None, field or 0) for field in fields]


def real_time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp if timestamp.isoformat(" ", "seconds") == text else None


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


@expected
def dq_column_profile():
    for table in ("web_logs", "access_logs"):
        rows = TABLES[table]
        for position, column in enumerate(schemas.TABLES[table].names, 1):
            non_nulls = values(rows, column)
            yield table, column, position, len(rows), len(non_nulls), len(
                set(non_nulls)
            ), len(non_nulls) == len(rows)


@expected
def dq_duplicates():
    for log_id, rows in groups(lambda row: row.log_id, RAW_WEB_LOGS):
        if len(rows) > 1:
            yield log_id, len(rows), len({tuple(vars(row).values()) for row in rows})


@expected
def dq_report():
    failure_counts = {
        "status_allowed": sum(
            status not in (200, 201, 301, 400, 404, 500)
            for status in values(RAW_WEB_LOGS, "status_code")
        ),
        "response_time_range": sum(
            not 50 <= ms <= 6000 for ms in values(RAW_WEB_LOGS, "response_time_ms")
        ),
        "log_id_unique": len(RAW_WEB_LOGS) - len(set(values(RAW_WEB_LOGS, "log_id"))),
        **{
            f"{name}_not_null": len(RAW_WEB_LOGS) - len(values(RAW_WEB_LOGS, name))
            for name in ("timestamp", "ip_address", "endpoint")
        },
    }
    for name, failure_count in failure_counts.items():
        yield name, len(RAW_WEB_LOGS), failure_count, failure_count == 0


@expected
def rejected_timestamp_shapes():
    rejected = [
        row.timestamp
        for row in TABLES["access_logs"]
        if real_time(row.timestamp) is None
    ]
    for pattern, raw_timestamps in groups(
        lambda text: text and re.sub("[0-9]", "9", text), rejected
    ):
        yield pattern, len(raw_timestamps), (
            None if pattern is None else min(raw_timestamps)
        )


@expected
def table_diff():
    def count_records(rows, normalize_timestamp) -> Counter:
        records = (
            vars(row) | {"timestamp": normalize_timestamp(row.timestamp)}
            for row in rows
        )
        return Counter(
            tuple(map(record.get, schemas.ACCESS_LOGS.names))
            for record in records
            if record["timestamp"]
        )

    web_counts = count_records(
        RAW_WEB_LOGS, lambda ts: ts and ts.replace(microsecond=0)
    )
    access_counts = count_records(TABLES["access_logs"], real_time)
    shared_dates = {record[1].date() for record in web_counts} & {
        record[1].date() for record in access_counts
    }
    for record in web_counts | access_counts:
        if (
            record[1].date() in shared_dates
            and web_counts[record] != access_counts[record]
        ):
            yield *record, web_counts[record], access_counts[record]


@expected
def traffic_gaps():
    for country, rows in groups(lambda row: row.country):
        for start, end in pairwise(sorted(values(rows, "timestamp"))):
            if end - start > timedelta(hours=1):
                yield country, start, end, (end - start).total_seconds()


@expected
def delivery_lateness():
    def get_delay_seconds(row) -> float | None:
        return row.timestamp and (row.received_at - row.timestamp).total_seconds()

    def classify_lateness(seconds: float | None) -> str:
        if seconds is None:
            return "UNKNOWN"
        return (
            "EARLY"
            if seconds < 0
            else "PROMPT" if seconds <= 60 else "DELAYED" if seconds <= 3600 else "LATE"
        )

    for key, rows in groups(
        lambda row: (
            truncate_to_hour(row.received_at),
            classify_lateness(get_delay_seconds(row)),
        ),
        TABLES["log_deliveries"],
    ):
        yield *key, len(rows), (
            None if "UNKNOWN" in key else max(map(get_delay_seconds, rows))
        )


@expected
def traffic_by_hour_type():
    for key, rows in groups(lambda row: (row.timestamp.hour, row.kind)):
        yield *key, len(rows), mean_response_time_ms(rows), 100 * count_with_outcomes(
            rows, "SUCCESS"
        ) / len(rows), total_bytes(rows)


@expected
def daily_trends():
    for day, rows in groups(lambda row: row.date):
        yield day, len(rows), mean_response_time_ms(rows), 100 * count_with_outcomes(
            rows, "SUCCESS"
        ) / len(rows)


@expected
def traffic_cube():
    for grouping_id, grouping_set in enumerate(
        product(*[(name, None) for name in ("date", "country", "kind", "outcome")])
    ):
        for key, rows in groups(
            lambda row: tuple(name and getattr(row, name) for name in grouping_set)
        ):
            yield grouping_id, *key, len(rows), mean_response_time_ms(
                rows
            ), total_bytes(rows)


@expected
def agent_families():
    def parse_user_agent(user_agent: str) -> tuple:
        return re.split("[/ ]", user_agent.lstrip(" "))[0] or None, "Bot" in user_agent

    for key, rows in groups(lambda row: parse_user_agent(row.user_agent or "")):
        yield *key, len(rows), len(addresses(rows)), total_bytes(rows)


@expected
def route_template_stats():
    def get_route_template(row) -> str:
        segments = re.split("[?#]", row.endpoint)[0].split("/")
        return "/".join(
            "{id}" if segment.isascii() and segment.isdigit() else segment
            for segment in segments
        )

    for template, rows in groups(get_route_template):
        error_rate = 100 * count_with_outcomes(rows, "SERVER_ERROR") / len(rows)
        yield template, len(rows), len(
            set(values(rows, "endpoint"))
        ), mean_response_time_ms(rows), error_rate


@expected
def service_slo_report():
    routes = sorted(
        (tuple(vars(route).values()) for route in TABLES["site_routes"]),
        key=lambda route: -len(route[0]),
    )
    route_groups = groups(
        lambda row: next(
            (route for route in routes if row.endpoint.startswith(route[0])),
            (None,) * 3,
        )
    )
    for (prefix, service, slo_ms), rows in (
        dict.fromkeys(routes, []) | dict(route_groups)
    ).items():
        within_slo = [
            100.0 * (ms <= slo_ms)
            for ms in values(rows, "response_time_ms")
            if slo_ms is not None
        ]
        within_slo_pct = statistics.fmean(within_slo) if within_slo else None
        yield prefix, service, slo_ms, len(rows), count_with_outcomes(
            rows, "SERVER_ERROR"
        ), within_slo_pct


@expected
def peak_days():
    daily_counts = Counter(values(REQUESTS, "date")).values()
    for day, rows in groups(lambda row: row.date):
        [peak] = Counter(sorted(row.timestamp.hour for row in rows)).most_common(1)
        yield day, len(rows), 1 + sum(
            count > len(rows) for count in daily_counts
        ), *peak


@expected
def api_vs_web_trend():
    counts = Counter((row.date, row.kind) for row in REQUESTS)
    daily_totals = Counter(values(REQUESTS, "date"))
    for (day, endpoint_type), count in counts.items():
        *window_counts, week_ago_count = (
            counts[day - timedelta(days=lag), endpoint_type] for lag in range(8)
        )
        yield day, endpoint_type, count, 100 * count / daily_totals[day], sum(
            window_counts
        ) / 7, (100 * (count / week_ago_count - 1) if week_ago_count else None)


@expected
def weekly_retention():
    active_counts = Counter()
    for _, rows in groups(lambda row: row.ip_address):
        week_starts = {row.date - timedelta(days=row.date.weekday()) for row in rows}
        active_counts.update(
            (min(week_starts), (week_start - min(week_starts)).days // 7)
            for week_start in week_starts
        )
    for (cohort, week_offset), retained_count in active_counts.items():
        yield cohort, week_offset, retained_count, active_counts[
            cohort, 0
        ], 100 * retained_count / active_counts[cohort, 0]


@expected
def active_ips():
    for day, rows in groups(lambda row: row.date):
        previously_seen_ips = addresses(row for row in REQUESTS if row.date < day)
        weekly_active_ips = addresses(
            row for row in REQUESTS if 0 <= (day - row.date).days <= 6
        )
        yield day, len(addresses(rows)), len(
            addresses(rows) - previously_seen_ips
        ), len(weekly_active_ips)


@expected
def endpoint_drilldown():
    for row in REQUESTS:
        if row.endpoint == "/admin" and date(2024, 12, 1) <= row.date <= date(
            2024, 12, 31
        ):
            yield tuple(getattr(row, name) for name in schemas.WEB_LOGS.names)


@expected
def latency_percentiles():
    for key, rows in groups(lambda row: (row.date, row.kind)):
        latency_buckets = values(rows, "speed")
        latencies = values(rows, "response_time_ms")
        percentiles = (
            np.percentile(latencies, [50, 95, 99]).tolist() if latencies else [None] * 3
        )
        yield *key, *map(
            latency_buckets.count, ("FAST", "NORMAL", "SLOW")
        ), *percentiles


@expected
def peak_concurrency():
    timed_requests = [row for row in REQUESTS if (row.response_time_ms or 0) > 0]
    intervals = [
        (row.timestamp, row.timestamp + timedelta(milliseconds=row.response_time_ms))
        for row in timed_requests
    ]
    for hour, rows in groups(
        lambda row: truncate_to_hour(row.timestamp), timed_requests
    ):
        start_times = sorted(set(values(rows, "timestamp")))
        in_flight = [
            sum(start <= ts < end for start, end in intervals) for ts in start_times
        ]
        yield hour, len(rows), max(in_flight), start_times[
            in_flight.index(max(in_flight))
        ]


@expected
def top_ip_per_country():
    for country, rows in groups(lambda row: row.country):
        for rank, ip_and_count in enumerate(
            Counter(sorted(values(rows, "ip_address"))).most_common(3), 1
        ):
            yield country, rank, *ip_and_count


@expected
def bandwidth_concentration():
    ip_groups = groups(
        lambda row: row.ip_address,
        [row for row in REQUESTS if (row.bytes_sent or 0) > 0],
    )
    ranked = sorted(
        ((ip, total_bytes(rows)) for ip, rows in ip_groups),
        key=lambda pair: (-pair[1], pair[0]),
    )
    cumulative_bytes = list(accumulate(byte_count for _, byte_count in ranked))
    for position, pair in enumerate(ranked):
        yield *pair, position + 1, 100 * cumulative_bytes[position] / cumulative_bytes[
            -1
        ]


@expected
def client_error_streaks():
    for ip, rows in groups(lambda row: row.ip_address):
        rows.sort(
            key=lambda row: (
                row.timestamp,
                row.log_id,
                nulls_last_sort_key(row.status_code),
            )
        )
        runs = [
            list(run)
            for _, run in groupby(rows, lambda row: row.outcome == "CLIENT_ERROR")
        ]
        runs_with_next_status = zip(
            runs, [*(run[0].status_code for run in runs[1:]), None]
        )
        streaks = [
            (run, next_status)
            for run, next_status in runs_with_next_status
            if count_with_outcomes(run, "CLIENT_ERROR") >= 10
        ]
        for streak_number, (run, next_status) in enumerate(streaks, 1):
            yield ip, streak_number, run[0].timestamp, run[-1].timestamp, len(
                run
            ), next_status


@expected
def network_traffic():
    networks_by_size = sorted(
        TABLES["ip_networks"],
        key=lambda net: (net.range_end - net.range_start, net.network_id),
    )

    def lookup_network(row) -> tuple:
        try:
            ip_int = int(ipaddress.IPv4Address(row.ip_address))
        except ValueError:
            return None, None, None
        matches = (
            net
            for net in networks_by_size
            if net.range_start <= ip_int <= net.range_end
        )
        return next(
            ((net.network_id, net.network_name, net.network_kind) for net in matches),
            (None, None, None),
        )

    for network, rows in groups(lookup_network):
        yield *network, len(rows), len(addresses(rows)), count_with_outcomes(
            rows, "CLIENT_ERROR", "SERVER_ERROR"
        )


@expected
def scanner_rings():
    components = []
    for _, rows in groups(lambda row: row.endpoint):
        scanner_ips = addresses(row for row in rows if row.status_code == 404)
        if 2 <= len(scanner_ips) <= 10 and not count_with_outcomes(
            rows, "SUCCESS", "REDIRECT"
        ):
            merged_component = scanner_ips.union(
                *(component for component in components if component & scanner_ips)
            )
            components = [
                merged_component,
                *(component for component in components if not component & scanner_ips),
            ]
    for component in components:
        yield from ((ip, min(component), len(component)) for ip in component)


@expected
def error_retries():
    for endpoint, rows in groups(lambda row: row.endpoint):
        errors, retries = [row for row in rows if row.outcome == "SERVER_ERROR"], []
        for error in errors:
            same_ip_rows = (row for row in rows if row.ip_address == error.ip_address)
            attempts = (
                (
                    (row.timestamp - error.timestamp).total_seconds(),
                    row.outcome != "SUCCESS",
                )
                for row in same_ip_rows
            )
            retries += sorted(attempt for attempt in attempts if 0 < attempt[0] <= 300)[
                :1
            ]
        if errors:
            mean_delay = (
                statistics.fmean(delay for delay, _ in retries) if retries else None
            )
            yield endpoint, len(errors), len(retries), sum(
                not failed for _, failed in retries
            ), mean_delay


@expected
def exit_rates():
    exit_counts = Counter()
    for _, rows in groups(lambda row: row.visitor):
        rows.sort(
            key=lambda row: (
                row.timestamp,
                row.log_id,
                row.endpoint,
                row.speed,
                row.outcome,
            )
        )
        session_exits = [
            row
            for row, next_row in pairwise(rows)
            if next_row.timestamp - row.timestamp > timedelta(minutes=30)
        ]
        exit_counts.update(
            (row.speed, row.outcome) for row in [*session_exits, rows[-1]]
        )
    for key, rows in groups(lambda row: (row.speed, row.outcome)):
        yield *key, len(rows), exit_counts[key], 100 * exit_counts[key] / len(rows)


@expected
def purchase_attribution():
    latest_referrers = {
        row.log_id: row.referrer
        for row in sorted(TABLES["log_referrers"], key=lambda row: row.referral_id)
    }

    def get_external_host(row) -> str:
        scheme, _, rest = (
            (latest_referrers.get(row.log_id) or "")
            .encode()
            .lower()
            .decode()
            .partition("://")
        )
        host = re.split("[/:?#]", rest)[0]
        return (
            host
            if scheme in ("http", "https")
            and not f".{host}".endswith(".rentwick.example")
            else ""
        )

    referrals = list(filter(get_external_host, REQUESTS))
    purchases_by_host = Counter()
    for purchase in REQUESTS:
        if purchase.endpoint == "/basket/receipt" and purchase.outcome == "SUCCESS":
            visitor_referrals = (
                row for row in referrals if row.visitor == purchase.visitor
            )
            touchpoints = sorted(
                (purchase.timestamp - row.timestamp, get_external_host(row))
                for row in visitor_referrals
            )
            purchases_by_host[
                next(
                    (
                        host
                        for age, host in touchpoints
                        if timedelta(0) <= age <= timedelta(hours=168)
                    ),
                    None,
                )
            ] += 1
    for host, rows in [*groups(get_external_host, referrals), (None, [])]:
        yield host, len(rows), len(set(values(rows, "visitor"))), purchases_by_host[
            host
        ]


@expected
def cache_savings(requests=REQUESTS, lifetime: int = 300):
    for endpoint, rows in groups(
        lambda row: row.endpoint, [row for row in requests if row.status_code == 200]
    ):
        expires_at, hits = datetime.min, []
        rows.sort(
            key=lambda row: (
                row.timestamp,
                row.log_id,
                nulls_last_sort_key(row.bytes_sent, row.response_time_ms),
            )
        )
        for row in rows:
            if row.timestamp < expires_at:
                hits.append(row)
            else:
                expires_at = row.timestamp + timedelta(seconds=lifetime)
        savings = (
            sum(max(value, 0) for value in values(hits, name))
            for name in ("bytes_sent", "response_time_ms")
        )
        yield endpoint, len(rows), len(hits), *savings


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_python_reference(spark, awkward_data, name):
    expected_rows = list(EXPECTED[name]())
    assert len(expected_rows) > 1
    assert_same_rows(all_queries()[name](spark, awkward_data).collect(), expected_rows)


def test_cache_savings_matches_reference_under_continuous_traffic(spark):
    rng = random.Random(3)
    rows = [
        make_request(
            endpoint=f"/{time_step}",
            timestamp=at(rng.randrange(3000) * time_step),
            bytes_sent=rng.randrange(-5, 99),
        )
        for time_step in (0.25, 1, 5)
        for _ in range(2500)
    ]
    actual_df = caching.cache_savings(make_silver_df(spark, rows), lifetime_seconds=7)
    assert_same_rows(
        actual_df.collect(), list(cache_savings(list(map(enriched, rows)), lifetime=7))
    )


def test_spike_must_strictly_exceed_two_standard_deviations(spark):
    # Hour 0 has mean 3 and standard deviation 2, so a count of 7 is exactly at the threshold.
    counts_by_hour = {0: [1, 1, 3, 3, 3, 3, 7], 1: [1, 1, 3, 3, 3, 3, 14], 2: [50]}
    rows = [
        make_request(timestamp=at(days=day, hours=hour - 12))
        for hour, daily_counts in counts_by_hour.items()
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    assert spikes.traffic_spikes(make_silver_df(spark, rows)).collect() == [
        (at(days=6).date(), 1, 14, 4.0)
    ]


def reference_search_term(endpoint: str) -> str:
    query_params = (
        endpoint.removeprefix("/find?").partition("#")[0].split("&")
        if endpoint.startswith("/find?")
        else []
    )
    text = next(
        (param[2:] for param in query_params if param.startswith("q=")), ""
    ).replace("+", " ")
    try:
        text = (
            text
            if re.search("%(?![0-9a-fA-F]{2})", text)
            else unquote(text, errors="strict")
        )
    except UnicodeDecodeError:
        pass
    return " ".join(filter(None, unicodedata.normalize("NFC", text.lower()).split(" ")))


def site_search_terms(requests):
    item_views = [
        row
        for row in requests
        if row.endpoint.startswith("/catalog/item/") and row.outcome == "SUCCESS"
    ]

    def is_followed_by_view(search) -> bool:
        delays = (
            view.timestamp - search.timestamp
            for view in item_views
            if view.visitor == search.visitor
        )
        return any(timedelta(0) < delay <= timedelta(seconds=300) for delay in delays)

    for term, searches in groups(
        lambda row: reference_search_term(row.endpoint), requests
    ):
        if term:
            yield term, len(searches), len(set(values(searches, "visitor"))), sum(
                map(is_followed_by_view, searches)
            )


def test_search_terms_match_reference_for_valid_and_malformed_encodings(spark):
    rng = random.Random(4)
    fragments = [
        "Saw",
        "saw",
        "+",
        "%20",
        "%2B",
        "%2541",
        "%",
        "%4",
        "%+1",
        "%C3",
        "%C3%89",
        "e%CC%81",
        "É",
        "%ff",
        "%EF%BF%BD",
        "\ufffd",
        "%ED%A0%80",
        "İ",
        "ΟΣ",
        "\t",
        "\n",
        "&q=b",
        "#x",
        "?q=c",
        "%F0%9F%94%A8",
    ]
    prefixes = ["/find?q="] * 6 + [
        "/find?aq=1&q=",
        "/find?",
        "/Find?q=",
        "/find/?q=",
        "/catalog/item/",
        "/catalog/item/",
    ]
    rows = [
        make_request(
            endpoint=rng.choice(prefixes)
            + "".join(rng.choices(fragments, k=rng.randrange(4))),
            user_agent=rng.choice(["a", "", None]),
            timestamp=at(rng.randrange(1500) * 100, microseconds=rng.choice([0, 0, 1])),
            status_code=rng.choice([200, 200, 299, 300, None]),
        )
        for _ in range(3000)
    ]
    rows += rows[:100]
    actual_df = acquisition.site_search_terms(make_silver_df(spark, rows))
    assert_same_rows(actual_df.collect(), site_search_terms(list(map(enriched, rows))))


@pytest.mark.parametrize("plain", [cache_savings, site_search_terms])
def test_query_without_sql_matches_python_reference_on_sample_site(
    spark, site_data, plain
):
    rows = pq.read_table(f"{site_data}/web_logs.parquet").to_pylist()
    requests = [
        enriched(row)
        for row in rows
        if None not in (row["timestamp"], row["ip_address"], row["endpoint"])
    ]
    assert_same_rows(
        all_queries()[plain.__name__](spark, site_data).collect(), plain(requests)
    )
