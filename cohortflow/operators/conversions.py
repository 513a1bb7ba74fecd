"""Join each install to the purchases made by the same installation within seven days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    lit,
    unix_date,
    when,
)

from cohortflow.functions.dates import seconds_between
from cohortflow.functions.parsing import read_wall_clock
from cohortflow.operators.joins import TILE_ROWS, tiled_join
from cohortflow.schemas import (
    LONG,
    INSTALL_RECORD,
    TIMESTAMP_NTZ,
    PURCHASE_RECORD,
    STRING,
    make_struct,
)

CONVERSION_DAYS = 7

TIMESTAMPS_SCHEMA = make_struct(record_type=STRING, mat_id=STRING, moment=TIMESTAMP_NTZ)
PAIRS_SCHEMA = make_struct(
    mat_id=STRING,
    installed_at=TIMESTAMP_NTZ,
    purchased_at=TIMESTAMP_NTZ,
    seconds_to_purchase=LONG,
)
PAIR_KEY = ("mat_id", "installed_at", "purchased_at")

_SECONDS_PER_DAY = 86_400


def extract_log_timestamps(log_df: DataFrame) -> DataFrame:
    """Select attribution log installs and purchases that have a ``mat_id`` and a parseable timestamp."""
    records_df = log_df.where(col("record_type").isin(INSTALL_RECORD, PURCHASE_RECORD))
    return records_df.select(
        "record_type", "mat_id", read_wall_clock(col("created")).alias("moment")
    ).dropna()


def get_candidate_days(timestamps_df: DataFrame) -> DataFrame:
    """Return the dates that could contain a join match or a duplicate of any input record, in a ``moment`` column."""
    lookback_days = when(
        col("record_type") == PURCHASE_RECORD, CONVERSION_DAYS
    ).otherwise(0)
    start_dates_df = timestamps_df.select(
        date_sub(col("moment").cast("date"), lookback_days).alias("first")
    ).distinct()
    offsets_df = start_dates_df.withColumn(
        "offset", explode(lit(list(range(CONVERSION_DAYS + 1))))
    )
    return offsets_df.select(date_add("first", "offset").alias("moment"))


def find_new_pairs(
    existing_df: DataFrame, new_df: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return install-purchase pairs involving a new record. Pairs are unique if the combined inputs have no duplicates."""
    return _join_installs_to_purchases(
        new_df, existing_df.unionByName(new_df), tile_rows
    ).union(_join_installs_to_purchases(existing_df, new_df, tile_rows))


def _join_installs_to_purchases(
    install_source_df: DataFrame, purchase_source_df: DataFrame, tile_rows: int
) -> DataFrame:
    # Including the week bucket in the join key limits each install to two weeks of candidate purchases.
    week = _week_bucket("installed_at")
    installs_df = _filter_by_record_type(
        install_source_df, INSTALL_RECORD, "installed_at"
    )
    installs_df = installs_df.withColumn("week", explode(array(week, week + 1)))
    purchases_df = _filter_by_record_type(
        purchase_source_df, PURCHASE_RECORD, "purchased_at"
    ).withColumn("week", _week_bucket("purchased_at"))
    seconds_to_purchase = seconds_between(col("installed_at"), col("purchased_at"))
    candidates_df = tiled_join(installs_df, purchases_df, ["mat_id", "week"], tile_rows)
    conversions_df = candidates_df.where(
        seconds_to_purchase.between(0, CONVERSION_DAYS * _SECONDS_PER_DAY)
    )
    return conversions_df.select(
        *PAIR_KEY, seconds_to_purchase.alias("seconds_to_purchase")
    )


def _filter_by_record_type(
    timestamps_df: DataFrame, record_type: str, name: str
) -> DataFrame:
    return timestamps_df.where(col("record_type") == record_type).select(
        "mat_id", col("moment").alias(name)
    )


def _week_bucket(timestamp_col: str) -> Column:
    return floor(unix_date(col(timestamp_col).cast("date")) / CONVERSION_DAYS)
