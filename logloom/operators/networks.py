"""Attribution of traffic to networks by IP address range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from logloom.functions.text import ipv4_number
from logloom.operators.tallies import aggregate_requests
from logloom.workspace import checkpoint

# Grid resolutions for indexing IP ranges. Each cell spans 2**bits addresses.
_GRID_BITS = (0, 8, 16, 24)
_LAST_IPV4 = 2**32 - 1


def _ranges_by_cell(networks: DataFrame) -> DataFrame:
    """Explode each distinct range into the cells it overlaps (at most 257) on the grid matching its size."""
    first_ip = greatest("range_start", lit(0))
    last_ip = least("range_end", lit(_LAST_IPV4))
    bits = greatest(
        *[
            when(last_ip - first_ip + 1 >= 2**grid_bits, grid_bits)
            for grid_bits in _GRID_BITS
        ]
    )
    cells = sequence(
        *[
            call_function("shiftright", bound, col("bits"))
            for bound in (first_ip, last_ip)
        ]
    )
    return (
        networks.filter(first_ip <= last_ip)
        .groupBy("range_start", "range_end")
        .agg(F.min("network_id").alias("network_id"))
        .withColumn("bits", bits)
        .withColumn("cell", explode(cells))
    )


def network_traffic(silver: DataFrame, networks: DataFrame) -> DataFrame:
    """Count requests, distinct IPs and errors per network, grouping unmatched IPs under a null network.

    Each IP is assigned to the narrowest range that contains it. The range lookup is an equi-join on
    grid cells, performed once per distinct IP.
    """
    ip_number = col("number")
    cells = array(
        *[
            struct(lit(bits).alias("bits"), shiftright(ip_number, bits).alias("cell"))
            for bits in _GRID_BITS
        ]
    )
    ips_by_cell = (
        aggregate_requests(silver, ["ip_address"], "n_errors")
        .withColumn("number", ipv4_number(col("ip_address")))
        .select("*", inline_outer(when(ip_number.isNotNull(), cells)))
    )
    range_width = col("range_end").cast("decimal(20,0)") - col("range_start")
    range_match = when(
        ip_number.between(col("range_start"), col("range_end")),
        struct(range_width, "network_id"),
    )
    # Materialize the small result here, where the join is guaranteed to split skewed cells.
    return checkpoint(
        ips_by_cell.join(_ranges_by_cell(networks), ["bits", "cell"], "left")
        .groupBy("ip_address", "n_requests", "n_errors")
        .agg(F.min(range_match)["network_id"].alias("network_id"))
        .groupBy("network_id")
        .agg(
            F.sum("n_requests").alias("total_requests"),
            count("*").alias("distinct_ips"),
            F.sum("n_errors").alias("error_count"),
        )
        .join(networks, "network_id", "left")
        .select(
            "network_id",
            "network_name",
            "network_kind",
            "total_requests",
            "distinct_ips",
            "error_count",
        )
    )
