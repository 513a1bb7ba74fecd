"""Fit power laws to cohort revenue curves and cluster the curves by shape."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    collect_list,
    expr,
    lit,
    pandas_udf,
    struct,
)

from cohortflow.functions.numbers import safe_divide, to_dollars, total
from cohortflow.models.task_fits import ConvergenceError, fit_power_curves
from cohortflow.operators.cohorts import (
    Cohorts,
    aggregate_cohort_totals,
    horizon_column,
    build_cohort_ledger,
    observed_horizons,
)
from cohortflow.session import materialize

SHAPE_HORIZONS = (1, 2, 3, 7, 14, 30)
SHAPE_END_AGE = 45
_SHARE_COLUMNS = [f"d{horizon}_share" for horizon in SHAPE_HORIZONS]


def fit_cohort_power_curves(cohorts: Cohorts) -> DataFrame:
    """Fit ``level * (age + 1)**exponent`` to each mature cohort's cumulative revenue per install before maturity.

    ``explained`` is the fraction of the curve's sum of squares that the fit accounts for.
    """
    ltv_config = cohorts.studio.ltv
    mature_age = ltv_config.mature_age
    last_horizon = max(ltv_config.horizons)

    @pandas_udf("level double, exponent double, explained double")
    def fit_curves(ages: pd.Series, revenues: pd.Series) -> pd.DataFrame:
        daily_revenue = np.zeros((len(ages), mature_age))
        row_indices = np.repeat(np.arange(len(ages)), ages.map(len))
        daily_revenue[row_indices, np.concatenate(ages.to_list())] = np.concatenate(
            revenues.to_list()
        )
        return pd.DataFrame(fit_power_curves(daily_revenue.cumsum(axis=1)))

    pre_maturity_ledger = build_cohort_ledger(cohorts).where(
        (col("cohort_age") >= mature_age) & (col("install_age") < mature_age)
    )
    totals_by_age = pre_maturity_ledger.groupBy(
        "as_of", *cohorts.keys, "cohort_age", "install_age"
    ).agg(total("installs").alias("installs"), total("revenue").alias("revenue"))
    # The collected list is bounded: at most one entry per age below mature_age.
    revenue_by_age = collect_list(
        struct("install_age", to_dollars("revenue").alias("revenue"))
    ).alias("steps")
    cohorts_with_revenue = aggregate_cohort_totals(
        totals_by_age, cohorts.grain, revenue_by_age, total("revenue").alias("earned")
    ).where("earned > 0")
    level = safe_divide("fit.level", "installs")
    return cohorts_with_revenue.withColumn(
        "fit", fit_curves("steps.install_age", "steps.revenue")
    ).select(
        *cohorts.keys,
        level.alias("level"),
        "fit.exponent",
        "fit.explained",
        (level * F.pow(lit(last_horizon + 1), "fit.exponent")).alias(
            f"d{last_horizon}_arpu"
        ),
    )


def cluster_curves(
    cohorts: Cohorts,
    n_clusters: int = 4,
    tolerance: float = 1e-3,
    max_passes: int = 1000,
) -> DataFrame:
    """Cluster cohorts with k-means by how early they earn their first 45 days' revenue.

    ``distance`` is the squared distance from a cohort's shape to its cluster centroid. There is no sampling
    and all sums are exact, so the result is independent of partitioning. Iteration stops once no centroid
    moves by more than ``tolerance``.
    """
    end_revenue_col = horizon_column(SHAPE_END_AGE)
    cohorts_with_revenue = observed_horizons(
        cohorts, (*SHAPE_HORIZONS, SHAPE_END_AGE)
    ).where(col(end_revenue_col) > 0)
    shares = (
        safe_divide(horizon_column(horizon), end_revenue_col).alias(name)
        for horizon, name in zip(SHAPE_HORIZONS, _SHARE_COLUMNS)
    )
    shapes = materialize(cohorts_with_revenue.select(*cohorts.keys, *shares), "shapes")

    cluster_means = _compute_centroids(
        shapes.withColumn("cluster", _assign_initial_clusters(shapes, n_clusters))
    )
    for _ in range(max_passes):
        centroids = list(cluster_means.values()) or [(0.0,) * len(_SHARE_COLUMNS)]
        if len(centroids) < n_clusters:
            centroids += _find_farthest_shape(shapes, centroids, tolerance)
        distances = _squared_distances(centroids)
        assignments = shapes.withColumn(
            "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
        )
        cluster_means = _compute_centroids(assignments)
        if all(
            math.dist(mean, centroids[cluster]) <= tolerance
            for cluster, mean in cluster_means.items()
        ):
            final_distances = _squared_distances(
                [
                    cluster_means.get(cluster, centroid)
                    for cluster, centroid in enumerate(centroids)
                ]
            )
            distance = F.round(final_distances[col("cluster")], 12).alias("distance")
            return assignments.select(*cohorts.keys, "d7_share", "cluster", distance)
    raise ConvergenceError(f"The clusters still moved after {max_passes} passes.")


def _exact_mean(value: str) -> Column:
    return expr(f"double(sum(try_cast({value} AS DECIMAL(28, 14)))) / count(*)")


def _assign_initial_clusters(shapes: DataFrame, n_clusters: int) -> Column:
    """Bucket cohorts from early to late revenue, splitting their summed shares at the quantiles of a fitted normal."""
    share_sum_expr = " + ".join(_SHARE_COLUMNS)
    moments = shapes.agg(
        _exact_mean(share_sum_expr), _exact_mean(f"pow({share_sum_expr}, 2)")
    ).first()
    mean, mean_square = (moment or 0.0 for moment in moments)
    stddev = math.sqrt(max(mean_square - mean**2, 0))
    boundaries = (
        mean + stddev * NormalDist().inv_cdf(bucket / n_clusters)
        for bucket in range(1, n_clusters)
    )
    return sum(
        ((expr(share_sum_expr) < boundary).cast("int") for boundary in boundaries),
        lit(0),
    )


def _compute_centroids(assignments: DataFrame) -> dict[int, tuple]:
    return {
        row[0]: row[1:]
        for row in sorted(
            assignments.groupBy("cluster")
            .agg(*map(_exact_mean, _SHARE_COLUMNS))
            .collect()
        )
    }


def _squared_distances(centroids: list[tuple]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(_SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _find_farthest_shape(
    shapes: DataFrame, centroids: list[tuple], tolerance: float
) -> list[tuple]:
    """Find the shape farthest from its nearest centroid, to reseed an empty cluster.

    Return it as a single-item list, or an empty list if every shape is within ``tolerance`` of a centroid.
    """
    min_sq_distance = array_min(_squared_distances(centroids))
    farthest = (
        shapes.where(min_sq_distance > tolerance**2)
        .agg(F.max(struct(min_sq_distance, *_SHARE_COLUMNS)))
        .first()[0]
    )
    return [farthest[1:]] if farthest else []
