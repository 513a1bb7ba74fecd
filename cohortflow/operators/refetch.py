"""Split attribution requests that hit the vendor's row limit into time ranges that stay under it.

The log is first aggregated to per-second counts, so a slice holds at most 43,200 counts regardless of its size.
A recursive CTE then bisects each range that reaches the limit and splits its counts between the two halves.
This needs no join and terminates after at most sixteen levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit, struct

from cohortflow.config import Studio
from cohortflow.functions.dates import truncate_to_half_day, seconds_between
from cohortflow.functions.parsing import read_wall_clock
from cohortflow.schemas import INSTALL_RECORD, PURCHASE_RECORD

# LIMIT ALL disables Spark's row limit for recursive CTEs.
_BISECTION_SQL = """
WITH RECURSIVE ranges AS (
    SELECT row_limit, record_type, ad_network, slice_start, 0 AS low, 12 * 60 * 60 AS high, row_count,
           if(row_count >= row_limit, seconds, array()) AS seconds
    FROM {slices}
    UNION ALL
    SELECT row_limit, record_type, ad_network, slice_start, half_low, half_high,
           aggregate(inside, 0L, (so_far, entry) -> so_far + entry.row_count), inside
    FROM (
        SELECT *, filter(seconds, entry -> entry.second >= half_low AND entry.second < half_high) AS inside
        FROM (SELECT *, shiftright(low + high, 1) AS middle FROM ranges WHERE row_count >= row_limit AND high - low > 1)
        LATERAL VIEW stack(2, low, middle, middle, high) AS half_low, half_high
    )
)
SELECT row_limit, record_type, ad_network, slice_start,
       slice_start + low * INTERVAL 1 SECOND AS range_start, slice_start + high * INTERVAL 1 SECOND AS range_end,
       row_count, row_count >= row_limit AS unsplittable
FROM (SELECT * FROM ranges LIMIT ALL)
WHERE row_count < row_limit OR high - low = 1
"""


def build_refetch_plan(
    log: DataFrame, row_limits: Sequence[int], studio: Studio
) -> DataFrame:
    """Build contiguous request ranges covering every non-empty half-day slice, for each ``row_limit``.

    A range includes ``range_start`` and excludes ``range_end``. Its ``row_count`` is under the limit, unless
    a single second reaches the limit, in which case the range is flagged ``unsplittable``.
    """
    if min(row_limits) < 1:
        raise ValueError("A row limit must be positive.")
    request_keys = ("record_type", "ad_network")
    created_at = col("moment")
    network_log = log.where(col("publisher_name").isin(*studio.attribution.networks))
    filtered_log = network_log.where(
        col("record_type").isin(INSTALL_RECORD, PURCHASE_RECORD)
    )
    filtered_log = filtered_log.withColumnRenamed("publisher_name", "ad_network")
    grouped_by_second = filtered_log.groupBy(
        *request_keys, read_wall_clock(col("created")).alias("moment")
    )
    counts_per_second = (
        grouped_by_second.agg(count("*").alias("row_count"))
        .dropna()
        .withColumn("slice_start", truncate_to_half_day(created_at))
    )
    count_entry = struct(
        seconds_between(col("slice_start"), created_at).alias("second"), "row_count"
    )
    slices = counts_per_second.groupBy(*request_keys, "slice_start").agg(
        F.sum("row_count").alias("row_count"),
        collect_list(count_entry).alias("seconds"),
    )
    slices_per_limit = slices.withColumn(
        "row_limit", explode(lit(sorted(set(row_limits))))
    )
    return log.sparkSession.sql(_BISECTION_SQL, slices=slices_per_limit)
