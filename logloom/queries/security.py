"""Security queries for traffic source analysis and abuse detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import networks, security
from logloom.queries.inputs import ERRORS_SQL, IS_ASSET_SQL, SILVER_SQL, silver
from logloom.sources.tables import load


def suspicious_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with more than 50 requests and an error rate of at least 20%."""
    return security.suspicious_ips(silver(spark, data_dir))


SUSPICIOUS_IPS_SQL = f"""
SELECT ip_address, count(*) AS request_count, {ERRORS_SQL} AS error_count, 100 * {ERRORS_SQL} / count(*) AS error_rate
FROM {SILVER_SQL} GROUP BY ip_address HAVING request_count > 50 AND 5 * error_count >= request_count"""


def suspicion_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the suspicious IP rule's precision and recall across thresholds, using analyst reviews as labels."""
    return security.suspicion_thresholds(
        silver(spark, data_dir), load(spark, data_dir, "ip_reviews")
    )


SUSPICION_THRESHOLDS_SQL = f"""
WITH verdicts AS (
    SELECT ip_address, last(is_abusive ORDER BY reviewed_at, review_id) AS abusive
    FROM ip_reviews WHERE is_abusive IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT abusive, count(*) AS n, {ERRORS_SQL} AS errors
    FROM {SILVER_SQL} JOIN verdicts USING (ip_address) GROUP BY ip_address, abusive),
limits AS (SELECT *, unnest([5, 10, 20, 35, 50]) AS error_pct FROM (SELECT unnest([0, 10, 20, 50, 100]) AS more_than)),
outcomes AS (
    SELECT more_than, error_pct, count(n) AS flagged_ips, count(*) FILTER (abusive) AS caught_ips,
           (SELECT count(*) FROM judged WHERE abusive) AS abusive_ips
    FROM limits LEFT JOIN judged ON n > more_than AND 100 * errors >= error_pct * n GROUP BY more_than, error_pct)
SELECT *, 100 * caught_ips / nullif(flagged_ips, 0) AS precision_pct,
       100 * caught_ips / nullif(abusive_ips, 0) AS recall_pct
FROM outcomes WHERE EXISTS (FROM judged)"""


def top_ip_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three IPs by request count for each country."""
    return security.top_ips_per_country(silver(spark, data_dir))


TOP_IP_PER_COUNTRY_SQL = f"""
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, ip_address))::INT AS ip_rank,
       ip_address, count(*) AS request_count
FROM {SILVER_SQL} GROUP BY country, ip_address QUALIFY ip_rank <= 3"""


def bandwidth_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank IPs by bytes served, with their cumulative share of total bandwidth."""
    return security.bandwidth_concentration(silver(spark, data_dir))


BANDWIDTH_CONCENTRATION_SQL = f"""
WITH served AS (
    SELECT ip_address, sum(bytes_sent)::BIGINT AS total_bytes FROM {SILVER_SQL} WHERE bytes_sent > 0 GROUP BY ALL)
SELECT *, row_number() OVER ranking AS ip_rank,
       100 * sum(total_bytes) OVER ranking / sum(total_bytes) OVER () AS cumulative_pct
FROM served WINDOW ranking AS (ORDER BY total_bytes DESC, ip_address)"""


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that would exceed a rate limit of 20 requests in a 60-second sliding window."""
    return security.request_bursts(silver(spark, data_dir))


REQUEST_BURSTS_SQL = f"""
WITH loads AS (
    SELECT ip_address, "timestamp", count(*) OVER (
        PARTITION BY ip_address ORDER BY epoch_us("timestamp") RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS n
    FROM {SILVER_SQL})
SELECT ip_address, max(n) AS peak_requests, first("timestamp" ORDER BY n DESC, "timestamp") AS peak_at,
       count(*) AS requests_over_limit
FROM loads WHERE n > 20 GROUP BY ALL"""


def client_error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of ten or more 4xx responses per IP, typical of brute-force attacks or scanning."""
    return security.client_error_streaks(silver(spark, data_dir))


CLIENT_ERROR_STREAKS_SQL = f"""
WITH ordered AS (
    SELECT *, row_number() OVER turns AS turn, lead(status_code) OVER turns AS status_after FROM {SILVER_SQL}
    WINDOW turns AS (PARTITION BY ip_address ORDER BY "timestamp", log_id, status_code NULLS LAST)),
refused AS (
    SELECT *, turn - row_number() OVER (PARTITION BY ip_address ORDER BY turn) AS run
    FROM ordered WHERE status_code BETWEEN 400 AND 499)
SELECT ip_address, (row_number() OVER (PARTITION BY ip_address ORDER BY run))::INT AS streak_no,
       min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS request_count,
       last(status_after ORDER BY turn) AS next_status
FROM refused GROUP BY ip_address, run HAVING count(*) >= 10"""


def polling_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that poll at a fixed interval, which indicates automation regardless of user agent."""
    return security.polling_clients(silver(spark, data_dir))


POLLING_CLIENTS_SQL = f"""
WITH calls AS (
    SELECT ip_address, user_agent, CASE WHEN {IS_ASSET_SQL} THEN endpoint END AS asset, epoch_us("timestamp") AS moment
    FROM {SILVER_SQL}),
pauses AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY ip_address, user_agent, asset ORDER BY moment) AS pause
    FROM calls QUALIFY pause > 0)
SELECT ip_address, user_agent, usual / 1e6 AS interval_seconds, count(*) AS pause_count,
       100 * count(*) FILTER (10 * abs(pause - usual) <= usual) / count(*) AS regular_pct
FROM (SELECT *, median(pause) OVER (PARTITION BY ip_address, user_agent, asset) AS usual FROM pauses)
GROUP BY ip_address, user_agent, asset, usual HAVING pause_count >= 20 AND regular_pct >= if(usual = 1e6, 90, 50)
QUALIFY row_number() OVER (
    PARTITION BY ip_address, user_agent ORDER BY pause_count DESC, regular_pct DESC, usual DESC) = 1"""


def network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and errors by source network to identify abusive IP ranges."""
    return networks.network_traffic(
        silver(spark, data_dir), load(spark, data_dir, "ip_networks")
    )


NETWORK_TRAFFIC_SQL = f"""
WITH addresses AS (
    SELECT ip_address, count(*) AS n, {ERRORS_SQL} AS errors,
           list_transform(string_split(ip_address, '.'), lambda part: try_cast(part AS UTINYINT)::BIGINT) AS octets
    FROM {SILVER_SQL} GROUP BY ip_address),
numbered AS (
    SELECT *, CASE WHEN len(octets) = 4 AND array_to_string(octets, '.') = ip_address
                   THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] END AS number
    FROM addresses),
owned AS (
    SELECT * FROM numbered LEFT JOIN ip_networks ON number BETWEEN range_start AND range_end
    QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY range_end::HUGEINT - range_start, network_id) = 1)
SELECT network_id, network_name, network_kind, sum(n)::BIGINT AS total_requests, count(*) AS distinct_ips,
       sum(errors)::BIGINT AS error_count
FROM owned GROUP BY ALL"""


def scanner_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of IPs that probe the same rare, nonexistent paths."""
    return security.scanner_rings(silver(spark, data_dir))


SCANNER_RINGS_SQL = f"""
WITH RECURSIVE requests AS {SILVER_SQL},
probes AS (
    SELECT DISTINCT endpoint, ip_address FROM requests
    WHERE status_code = 404 AND endpoint IN (
        SELECT endpoint FROM requests GROUP BY endpoint
        HAVING min(status_code) >= 400 AND count(DISTINCT ip_address) FILTER (status_code = 404) BETWEEN 2 AND 10)),
links AS (SELECT DISTINCT a.ip_address, b.ip_address AS peer FROM probes a JOIN probes b USING (endpoint)),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.ip_address, links.peer FROM reach JOIN links ON links.ip_address = reach.peer)
SELECT ip_address, min(peer) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL"""
