"""Estimate the organic install uplift associated with each network's paid spend.

For each market, daily organic installs are modelled as a baseline (trend, weekday and yearly seasonality)
plus one non-negative effect per network. Spend is transformed by geometric adstock with a daily decay factor
of ``carry_over``, then by a saturation curve that reaches half its maximum at ``half_saturation`` times the
network's mean non-zero daily spend (after Jin et al., "Bayesian Methods for Media Mix Modeling with Carryover
and Shape Effects", 2017). Both hyperparameters are selected on holdout weeks.

The estimates are observational and do not establish causality. Effects cannot be negative, so noise alone
yields small positive ones. An uplift is ``supported`` only if it exceeds twice its ``standard_error`` and
``holdout_r2`` exceeds ``baseline_r2``, the same score without spend features.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product
from math import tau

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    lit,
    nanvl,
    pmod,
    posexplode,
    row_number,
    sequence,
    sin,
    size,
    try_divide,
    unix_date,
    var_pop,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cohortflow.config import Studio
from cohortflow.functions.marketing import ORGANIC, normalize_network_name
from cohortflow.functions.numbers import safe_divide
from cohortflow.models.task_fits import solve_uplift, compute_gram_matrices
from cohortflow.operators.joins import match
from cohortflow.schemas import DOUBLE, make_struct
from cohortflow.session import ScratchDir, materialize

ADSTOCK_DECAY_RATES = (0.0, 0.4, 0.7, 0.9)
HALF_SATURATIONS = (8.0, 2.0, 0.5)

_HYPERPARAMETER_COLUMNS = ("carry_over", "half_saturation")
_BASELINE_TERMS = 11
# Maximum days packed into one row, which bounds row size regardless of the length of a market's history.
_BLOCK_DAYS = 256
_FIT_SCHEMA = make_struct(
    holdout_error=DOUBLE,
    baseline_error=DOUBLE,
    uplift_installs=ArrayType(DOUBLE),
    standard_error=ArrayType(DOUBLE),
)


def estimate_organic_uplift(
    installs: DataFrame, spending: DataFrame, as_of: date, studio: Studio
) -> DataFrame:
    """Estimate uplift per app, platform and network from warehouse tables, treating missing days as zero installs."""
    organic = installs.where(col("source") == ORGANIC).withColumnRenamed(
        "install_date", "date"
    )
    spend = spending.withColumnRenamed("acquire_source", "network")
    return estimate_market_uplift(
        organic, spend, ["app", "platform"], as_of, studio, gaps_are_zero=True
    )


def estimate_market_uplift(
    organic: DataFrame,
    spend: DataFrame,
    market_keys: Sequence[str],
    as_of: date,
    studio: Studio,
    gaps_are_zero: bool = False,
) -> DataFrame:
    """Estimate uplift for every market and network in ``spend`` before ``as_of``, including null keys.

    ``organic`` holds ``installs`` by ``date``, and ``spend`` holds ``spend`` by ``date`` and ``network``. Rows that
    cannot be estimated are kept with null estimates and the reason in ``status``. Blocks of days are reduced to
    Gram matrices, so a task fits one market and hyperparameter combination without loading its daily series.
    """
    network = normalize_network_name(col("network"), studio).alias("network")
    spend_rows = spend.select(
        *market_keys,
        "date",
        lit(True).alias("is_spend"),
        network,
        col("spend").alias("amount"),
    )
    install_rows = organic.select(
        *market_keys,
        "date",
        lit(False).alias("is_spend"),
        col("installs").alias("amount"),
    )
    combined = spend_rows.unionByName(install_rows, allowMissingColumns=True).where(
        col("date") < as_of
    )
    daily = combined.groupBy(
        *market_keys, "is_spend", "network", unix_date("date").alias("day")
    )
    amount = nanvl(F.sum("amount").cast("double"), lit(None))

    with ScratchDir(spend.sparkSession, "uplift") as scratch:
        series = scratch.table(daily.agg(amount.alias("amount")))
        days = scratch.table(_build_daily_features(series, market_keys, gaps_are_zero))
        networks = scratch.table(_summarise_networks(series, days, market_keys))
        blocks = _build_block_matrices(
            _compute_adstock_increments(series, days, networks, market_keys),
            days,
            market_keys,
        )
        candidate_fits = scratch.table(
            _fit_markets(_compute_block_gram_matrices(blocks, market_keys), market_keys)
        )
        estimates = materialize(
            _build_network_estimates(
                networks,
                days,
                _select_best_fit(candidate_fits, days, market_keys),
                market_keys,
            ),
            "uplift",
        )
    is_supported = expr(
        "holdout_r2 > baseline_r2 AND uplift_installs > 2 * standard_error"
    )
    return estimates.select(
        *market_keys,
        "network",
        "spend",
        "uplift_installs",
        "standard_error",
        safe_divide("uplift_installs", "spend").alias("uplift_per_dollar"),
        safe_divide("uplift_installs", "organic_installs").alias("organic_share"),
        "carry_over",
        "half_saturation",
        "days",
        "holdout_r2",
        "baseline_r2",
        coalesce(is_supported, lit(False)).alias("supported"),
        "status",
    )


def _build_daily_features(
    series: DataFrame, market_keys: Sequence[str], gaps_are_zero: bool
) -> DataFrame:
    """Build features and a holdout flag for each day with known ``installs``.

    ``variables`` holds weekday indicators, linear and quadratic trends, yearly Fourier terms and installs.
    """
    days = series.where("NOT is_spend AND amount IS NOT NULL").select(
        *market_keys, "day", col("amount").alias("installs")
    )
    if gaps_are_zero:
        day_ranges = days.groupBy(*market_keys).agg(
            sequence(F.min("day"), F.max("day")).alias("span")
        )
        days = match(
            day_ranges.select(*market_keys, explode("span").alias("day")),
            days,
            [*market_keys, "day"],
        )
        days = days.fillna({"installs": 0})
    day = col("day")
    weekdays = [(pmod(day, 7) == weekday).cast("double") for weekday in range(7)]
    trend = (day - avg(day).over(Window.partitionBy(*market_keys))) / 365.25
    year_phase = tau * day / 365.25
    variables = array(
        *weekdays, trend, trend * trend, sin(year_phase), cos(year_phase), "installs"
    )
    return days.withColumns(
        {"variables": variables, "held_out": pmod(floor(day / 7), 4) == 0}
    )


def _get_spend_rows(series: DataFrame) -> DataFrame:
    return (
        series.where("is_spend")
        .drop("is_spend")
        .withColumn("amount", greatest("amount", lit(0.0)))
    )


def _summarise_networks(
    series: DataFrame, days: DataFrame, market_keys: Sequence[str]
) -> DataFrame:
    """Compute each network's mean non-zero daily spend (``usual``) and total ``spend`` on days with known installs.

    Networks with a positive total get a zero-based feature index, ``position``.
    """
    # Force a sort-merge join: daily rows compress so well that Spark would otherwise broadcast millions of them.
    daily_spend = match(
        _get_spend_rows(series),
        days.select(*market_keys, "day", "installs").hint("merge"),
        [*market_keys, "day"],
    )
    networks = daily_spend.groupBy(*market_keys, "network").agg(
        expr("bround(sum(if(installs IS NULL, 0, amount)), 6)").alias("spend"),
        expr("avg(nullif(amount, 0))").alias("usual"),
    )
    is_active = col("spend") > 0
    position = (
        row_number().over(
            Window.partitionBy(*market_keys, is_active).orderBy(
                asc_nulls_last("network")
            )
        )
        - 1
    )
    return networks.withColumn("position", when(is_active, position))


def _with_day_blocks(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"stretch": floor(col("day") / _BLOCK_DAYS), "place": pmod("day", _BLOCK_DAYS)}
    )


def _compute_adstock_increments(
    series: DataFrame, days: DataFrame, networks: DataFrame, market_keys: Sequence[str]
) -> DataFrame:
    """Compute each network's adstock increments (``gains``) by block (``stretch``) and day offset (``place``).

    There is one increment per decay rate, normalised by mean non-zero daily spend. Adstock is the exponential
    moving average of spend, initialised to the first day's value. A block's increments come from its own days'
    spend, plus the carry-over from all earlier blocks on its first day.
    """
    first_days = series.groupBy(*market_keys).agg(F.min("day").alias("first_day"))
    active_networks = match(
        networks.where("position IS NOT NULL"), first_days, market_keys
    ).hint("shuffle_hash")
    daily_spend = _with_day_blocks(
        match(
            _get_spend_rows(series).where("amount > 0"),
            active_networks,
            [*market_keys, "network"],
            "inner",
        )
    )
    decay_rates = {f"gain{i}": rate for i, rate in enumerate(ADSTOCK_DECAY_RATES)}
    scaled_spend = col("amount") / col("usual")
    is_first_day = col("day") == col("first_day")
    increments = daily_spend.withColumns(
        {
            name: scaled_spend * when(is_first_day, 1).otherwise(1 - rate)
            for name, rate in decay_rates.items()
        }
    )

    def sum_decayed(lag_days: Column) -> list[Column]:
        return [
            F.sum(col(name) * F.pow(rate, lag_days)).alias(name)
            for name, rate in decay_rates.items()
        ]

    block_ends = increments.groupBy(
        *market_keys, "position", (col("stretch") + 1).alias("next")
    )
    block_ends = block_ends.agg(*sum_decayed(_BLOCK_DAYS - col("place")))
    observed_blocks = _with_day_blocks(days).select(*market_keys, "stretch").distinct()
    later_blocks = match(
        block_ends, observed_blocks.hint("merge"), market_keys, "inner"
    ).where("stretch >= next")
    carry_over = later_blocks.groupBy(*market_keys, "position", "stretch").agg(
        *sum_decayed(expr("stretch - next") * _BLOCK_DAYS)
    )
    columns = (
        *market_keys,
        "stretch",
        "place",
        "position",
        array(*decay_rates).alias("gains"),
    )
    return increments.select(*columns).union(
        carry_over.withColumn("place", lit(0)).select(*columns)
    )


def _build_block_matrices(
    increments: DataFrame, days: DataFrame, market_keys: Sequence[str]
) -> DataFrame:
    """Collect flattened ``days`` and ``spend`` matrices into one row per market and block with known installs."""
    day_vector = concat(
        array("place", col("held_out").cast("double")), "variables"
    ).alias("days")
    spend_vector = concat(
        array("place", col("position").cast("double")), "gains"
    ).alias("spend")
    day_rows = _with_day_blocks(days).select(*market_keys, "stretch", day_vector)
    combined = day_rows.unionByName(
        increments.select(*market_keys, "stretch", spend_vector),
        allowMissingColumns=True,
    )
    matrices = (flatten(collect_list(name)).alias(name) for name in ("days", "spend"))
    return (
        combined.groupBy(*market_keys, "stretch").agg(*matrices).where(size("days") > 0)
    )


def _compute_block_gram_matrices(
    blocks: DataFrame, market_keys: Sequence[str]
) -> DataFrame:
    """Compute Gram matrices (``sums``) per block and hyperparameter combination, without replicating daily rows."""

    @arrow_udf(ArrayType(ArrayType(DOUBLE)))
    def gram_matrices_udf(days: pa.Array, spend: pa.Array) -> pa.Array:
        day_matrices = (
            flat.values.to_numpy().reshape(-1, _BASELINE_TERMS + 3) for flat in days
        )
        spend_matrices = (
            flat.values.to_numpy().reshape(-1, len(ADSTOCK_DECAY_RATES) + 2)
            for flat in spend
        )
        grams = [
            list(compute_gram_matrices(*block, ADSTOCK_DECAY_RATES, HALF_SATURATIONS))
            for block in zip(day_matrices, spend_matrices)
        ]
        return pa.array(grams, pa.list_(pa.list_(pa.float64())))

    block_grams = blocks.select(
        *market_keys,
        posexplode(gram_matrices_udf("days", "spend")).alias("setting", "sums"),
    )
    param_grid = zip(
        _HYPERPARAMETER_COLUMNS, zip(*product(ADSTOCK_DECAY_RATES, HALF_SATURATIONS))
    )
    return block_grams.withColumns(
        {name: get(lit(list(values)), "setting") for name, values in param_grid}
    ).drop("setting")


def _fit_markets(block_grams: DataFrame, market_keys: Sequence[str]) -> DataFrame:
    """Fit every hyperparameter combination for each market with enough days."""
    group_keys = [*market_keys, *_HYPERPARAMETER_COLUMNS]

    def fit_group(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        fit = solve_uplift(blocks["sums"].tolist(), _BASELINE_TERMS)
        return pd.DataFrame([dict(zip(group_keys, key)) | fit] if fit else [])

    # Partition by market: its Gram matrices share most entries across hyperparameters and compress well together.
    groups = (
        block_grams.repartition(*market_keys).groupBy(*group_keys)
        if market_keys
        else block_grams.groupBy(*group_keys)
    )
    return groups.applyInPandas(
        fit_group, StructType([*block_grams.select(*group_keys).schema, *_FIT_SCHEMA])
    )


def _select_best_fit(
    candidate_fits: DataFrame, days: DataFrame, market_keys: Sequence[str]
) -> DataFrame:
    """Select each market's fit with the highest holdout R-squared; scores are null if the holdout has no variance."""
    total_sum_squares = (
        days.where("held_out")
        .groupBy(*market_keys)
        .agg((count("*") * var_pop("installs")).alias("spread"))
    )
    scores = {
        f"{name}_r2": 1 - try_divide(f"{name}_error", "spread")
        for name in ("holdout", "baseline")
    }
    # Break ties by the least carry-over, then the least saturation.
    order = (
        expr("bround(coalesce(holdout_r2, 0), 9)").desc(),
        "carry_over",
        desc("half_saturation"),
    )
    rank = row_number().over(Window.partitionBy(*market_keys).orderBy(*order))
    return (
        match(candidate_fits, total_sum_squares, market_keys)
        .withColumns(scores)
        .withColumn("rank", rank)
        .where("rank = 1")
    )


def _build_network_estimates(
    networks: DataFrame,
    days: DataFrame,
    best_fits: DataFrame,
    market_keys: Sequence[str],
) -> DataFrame:
    """Return each network's estimates, with a ``status`` of ``fitted`` or the reason they are missing."""
    totals = days.groupBy(*market_keys).agg(
        count("*").alias("days"), F.sum("installs").alias("organic_installs")
    )
    joined = match(match(networks, totals, market_keys), best_fits, market_keys)
    status = when(isnull("days"), "no installs").when(
        isnull("uplift_installs"), "too few days"
    )
    joined = joined.withColumn(
        "status", status.when(isnull("position"), "no spend").otherwise("fitted")
    )
    network_columns = {
        name: nanvl(get(name, "position"), lit(None))
        for name in ("uplift_installs", "standard_error")
    }
    market_column_names = (
        "organic_installs",
        *_HYPERPARAMETER_COLUMNS,
        "holdout_r2",
        "baseline_r2",
    )
    market_columns = {
        name: when(col("status") == "fitted", col(name)) for name in market_column_names
    }
    return joined.withColumns(
        {
            **network_columns,
            **market_columns,
            "days": coalesce("days", lit(0)).cast("int"),
        }
    )
