"""Request classification expressions based on the standard log column names.

String matching is literal and case-sensitive. A null status counts as a server error and a null
response time as slow, since both mean that the server never completed the response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Substrings to match in the user agent and the path.
BOT_MARKER = "Bot"
API_MARKER = "/api/"
ADMIN_MARKER = "/admin"

# Bucket labels in ascending order, with exclusive upper bounds for all but the last bucket.
STATUS_CATEGORIES = ("SUCCESS", "REDIRECT", "CLIENT_ERROR", "SERVER_ERROR")
STATUS_BOUNDS = (300, 400, 500)
PERFORMANCE_CLASSES = ("FAST", "NORMAL", "SLOW")
PERFORMANCE_BOUNDS_MS = (500, 2000)

FIRST_REDIRECT, FIRST_CLIENT_ERROR, FIRST_SERVER_ERROR = STATUS_BOUNDS
FAST_MS, SLOW_MS = PERFORMANCE_BOUNDS_MS

NOT_FOUND = 404

# File extensions of static assets that a browser loads with a page.
ASSET_PATTERN = r"^[^?#]*\.(?:css|js|png|jpe?g|gif|webp|svg|ico|woff2?)(?:[?#]|\z)"


def _bucketize(column: str, bounds: Sequence[int], labels: Sequence[str]) -> Column:
    cases = [when(col(column) < bound, label) for bound, label in zip(bounds, labels)]
    return coalesce(*cases, lit(labels[-1]))


def is_bot() -> Column:
    """Return whether the user agent contains the bot marker; false for a null user agent."""
    return coalesce(col("user_agent").contains(BOT_MARKER), lit(False))


def is_asset() -> Column:
    """Return whether the endpoint is a static asset, such as a stylesheet or an image."""
    return col("endpoint").contains(".") & col("endpoint").rlike(ASSET_PATTERN)


def endpoint_type() -> Column:
    """Classify the endpoint as API, ADMIN or WEB by path prefix (silver layer convention)."""
    endpoint = col("endpoint")
    return (
        when(endpoint.startswith(API_MARKER), "API")
        .when(endpoint.startswith(ADMIN_MARKER), "ADMIN")
        .otherwise("WEB")
    )


def access_endpoint_type() -> Column:
    """Classify the endpoint as API if it contains the API marker, otherwise WEB (access log convention)."""
    return when(col("endpoint").contains(API_MARKER), "API").otherwise("WEB")


def status_category() -> Column:
    """Return the uppercase status category used in the silver layer."""
    return _bucketize("status_code", STATUS_BOUNDS, STATUS_CATEGORIES)


def access_status_category() -> Column:
    """Return the lowercase status category used in cleaned access logs."""
    return _bucketize(
        "status_code", STATUS_BOUNDS, [label.lower() for label in STATUS_CATEGORIES]
    )


def performance_class() -> Column:
    """Classify the response time as FAST, NORMAL or SLOW."""
    return _bucketize("response_time_ms", PERFORMANCE_BOUNDS_MS, PERFORMANCE_CLASSES)


def _status() -> Column:
    return coalesce(col("status_code"), lit(FIRST_SERVER_ERROR))


def is_success() -> Column:
    """Return whether the status is below 300. Like the predicates below, this is never null."""
    return _status() < FIRST_REDIRECT


def is_client_error() -> Column:
    """Return whether the status is in the 4xx range."""
    return _status().between(FIRST_CLIENT_ERROR, FIRST_SERVER_ERROR - 1)


def is_server_error() -> Column:
    """Return whether the status is null or at least 500."""
    return _status() >= FIRST_SERVER_ERROR


def is_error() -> Column:
    """Return whether the request resulted in a client or server error."""
    return _status() >= FIRST_CLIENT_ERROR
