"""Expressions for parsing URLs, user agents and IP addresses."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    java_method,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    translate,
    trim,
    try_url_decode,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def _substring_before(text: Column, *delimiters: str) -> Column:
    for delimiter in delimiters:
        text = substring_index(text, delimiter, 1)
    return text


def url_path(endpoint: Column) -> Column:
    """Strip the query string and fragment from the endpoint."""
    return _substring_before(endpoint, "?", "#")


def route_template(endpoint: Column) -> Column:
    """Return the path with every all-digit segment replaced by ``{id}``."""
    return regexp_replace(url_path(endpoint), r"(?<![^/])[0-9]++(?![^/])", "{id}")


def url_host(url: Column) -> Column:
    """Extract the host of an HTTP(S) URL, lowercasing ASCII letters only; empty for any other string."""
    host = regexp_extract(url, r"(?i)\Ahttps?://([^/:?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def query_parameter(endpoint: Column, name: str) -> Column:
    """Extract the first value of a query parameter without URL-decoding it; empty if the parameter is missing."""
    query = regexp_extract(endpoint, r"\A[^?#]*\?([^#]*)", 1)
    return regexp_extract(query, rf"(?:\A|&){re.escape(name)}=([^&]*)", 1)


def decode_form_value(value: Column) -> Column:
    """Replace ``+`` with a space and decode percent escapes as UTF-8. If any escape is invalid, none are decoded."""
    is_well_formed = ~value.rlike("%(?![0-9A-Fa-f]{2})")
    # The decoder replaces invalid UTF-8 with U+FFFD, so exclude any existing U+FFFD from the check.
    is_utf8 = ~try_url_decode(
        regexp_replace(value, "(?i)%EF%BF%BD|\ufffd", "?")
    ).contains("\ufffd")
    return when(is_well_formed & is_utf8, try_url_decode(value)).otherwise(
        translate(value, "+", " ")
    )


def normalize_search_term(value: Column) -> Column:
    """Decode, lowercase and NFC-normalize a form value, then trim it and collapse repeated spaces."""
    # Spark has no built-in Unicode normalization function, but it bundles the ICU library.
    normalizer = [lit("com.ibm.icu.text.Normalizer"), lit("compose")]
    normalized = java_method(
        *normalizer, lower(coalesce(decode_form_value(value), lit(""))), lit(False)
    )
    return regexp_replace(trim(normalized), " +", " ")


def agent_family(user_agent: Column) -> Column:
    """Extract the leading product name from a user agent; null if there is none."""
    return empty_as_null(_substring_before(ltrim(user_agent), "/", " "))


def mask_digits(text: Column) -> Column:
    """Replace every ASCII digit with 9 to expose the format of the string."""
    return translate(text, "012345678", "999999999")


def ipv4_number(address: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to a long; null if it is invalid or has leading zeros."""
    value = aggregate(
        split(address, r"\."),
        lit(0).cast("long"),
        lambda acc, octet: acc * 256 + octet.cast("long"),
    )
    return when(address.rlike(_IPV4), value)


def mask_ip_address(address: Column) -> Column:
    """Zero the last octet of a dotted-decimal IPv4 address; return ``masked`` for any other input."""
    return when(
        address.rlike(_IPV4), concat(substring_index(address, ".", 3), lit(".0"))
    ).otherwise("masked")
