"""Tests that JSON line validation and parsing match Python's json module."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from logloom.operators import json_lines
from tests.support import make_input_df

JSON_TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def parse_strict_json_object(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate synthetic JSON lines, most of them randomly corrupted."""
    rng = random.Random(6)
    fragments = [
        *'"\\ ,:{}[]0-.e\t',
        '\\"',
        '" ',
        "null",
        "é",
        "$1",
        '{"seal":true}',
        '],"values":[',
        '"damage":',
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    def random_value():
        return rng.choice(
            [
                random_text(),
                random_text(),
                200,
                200,
                "200",
                -1,
                2**31,
                0.5,
                True,
                None,
                [random_text()],
                {random_text(): random_text()},
            ]
        )

    def random_line() -> str:
        fields = {
            rng.choice(
                ["endpoint", "status_code", "seal", random_text()]
            ): random_value()
            for _ in range(rng.randrange(4))
        }
        line = json.dumps(
            fields,
            ensure_ascii=False,
            separators=rng.choice([(",", ":"), (" , ", " : ")]),
        )
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(["", rng.choice(fragments)])
                + line[offset + rng.randrange(2) :]
            )
        return line

    return [random_line() for _ in range(30_000)]


@pytest.fixture(scope="module")
def lines(spark, texts):
    rows = [
        {"line_id": line_id, "file_path": "f", "raw_line": text}
        for line_id, text in enumerate(texts)
    ]
    return make_input_df(spark, "log_lines", rows)


def test_parse_lines_matches_python_json(lines):
    rows = json_lines.parse_lines(lines).collect()
    assert len({row.reason for row in rows}) == 4
    for row in rows:
        fields = parse_strict_json_object(row.raw_line)
        if fields is None:
            assert row.reason in (
                json_lines.NOT_AN_OBJECT,
                json_lines.BLANK,
            ), row.raw_line
            continue
        status = fields.get("status_code")
        endpoint = fields.get("endpoint")
        if status is not None and not (
            type(status) is int and -(2**31) <= status < 2**31
        ):
            assert row.reason == json_lines.BAD_INTEGER, row.raw_line
            continue
        decoded = (
            row.endpoint
            if isinstance(endpoint, str | None)
            else json.loads(row.endpoint)
        )
        assert (row.reason, row.status_code, decoded) == (
            None,
            status,
            endpoint,
        ), row.raw_line


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    literals = [
        "1733000000.123",
        "0.12345678901234567890123",
        "1e400",
        "1E+2",
        "-0",
        "-0.0",
        "1.50",
        "9" * 1500,
        '[1.0,{"1.0":"#2.50","b":-1e-7},"\\"3.0"]',
    ]
    rows = [
        {
            "line_id": line_id,
            "file_path": "f",
            "raw_line": f'{{"a":"\\\\","endpoint": {text} ,"status_code":-0}}',
        }
        for line_id, text in enumerate([*literals, "01.5", "1.", "1.5.5", "{1.5:1}"])
    ]
    parsed_df = json_lines.parse_lines(make_input_df(spark, "log_lines", rows)).orderBy(
        "line_id"
    )
    assert (
        parsed_df.select("endpoint", "status_code").collect()
        == [(text, 0) for text in literals] + [(None, None)] * 4
    )


def test_field_profile_matches_python_json(lines, texts):
    expected = Counter(
        (name, JSON_TYPE_NAMES[type(value)])
        for text in texts
        for name, value in (parse_strict_json_object(text) or {}).items()
    )
    assert {
        row[:2]: row.line_count for row in json_lines.field_profile(lines).collect()
    } == expected
