"""Logistic regression models for player conversion propensity and invalid purchase probability."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from cohortflow.config import Studio
from cohortflow.functions.numbers import coalesce_zero, total
from cohortflow.models.task_fits import ConvergenceError
from cohortflow.operators.players import is_new_player, player_age
from cohortflow.operators.purchases import (
    is_purchase_event,
    is_valid_purchase,
    purchase_price,
)
from cohortflow.schemas import INVALID, PURCHASE_RECORD, VERIFIED
from cohortflow.session import checkpoint

# Features cover player ages up to LAST_OBSERVED_AGE; the label covers later purchases up to LAST_CONVERSION_AGE.
LAST_OBSERVED_AGE = 1
LAST_CONVERSION_AGE = 30
ENGAGEMENT_EVENTS = {
    "sessions": "App Opened",
    "levels": "Level Completed",
    "store_visits": "Store Viewed",
    "ads_watched": "Ad Watched",
    "crashes": "Crash",
}
MAX_PASSES = 10_000

_PLAYER_KEY = ("app", "user_id", "birth_day")
_PURCHASE_FEATURES = (
    "app",
    "platform",
    "ad_network",
    "sub_publisher_id",
    "sub_site_id",
)
# Attribution columns that score_invalid_purchases reads in addition to the record key.
VALIDATION_COLUMNS = (
    "log_id",
    "revenue_usd",
    "purchase_validation_status",
    *_PURCHASE_FEATURES,
)


def score_conversion_propensity(
    events: DataFrame, train_before: date, as_of: date, studio: Studio
) -> DataFrame:
    """Return propensity scores and actual outcomes for players who installed on or after ``train_before``.

    Only players whose conversion window has closed are included.
    """
    players = checkpoint(_build_player_features(events, as_of, studio))
    feature_columns = [
        name for name in players.columns if name not in (*_PLAYER_KEY, "converted")
    ]
    encoder = VectorAssembler(inputCols=feature_columns, outputCol="features")
    is_training = col("birth_day") < train_before
    scored = _score(
        players.where(is_training),
        players.where(~is_training),
        "converted",
        encoder,
        feature_columns,
    )
    return scored.select(*_PLAYER_KEY, "converted", "score")


def _build_player_features(events: DataFrame, as_of: date, studio: Studio) -> DataFrame:
    """Build the ``converted`` label and log-scaled early activity features for each player."""
    age = player_age()
    mature_player_events = events.where(
        isnotnull("user_id")
        & (col("birth_day") < as_of - timedelta(LAST_CONVERSION_AGE))
    )
    relevant_events = mature_player_events.where(
        (age <= LAST_OBSERVED_AGE) | is_new_player() | is_purchase_event(studio)
    ).select(
        "event_id",
        *_PLAYER_KEY,
        "platform",
        "event_name",
        age.alias("age"),
        is_new_player().alias("is_new"),
        when(
            is_valid_purchase(as_of, studio), greatest(purchase_price(studio), lit(0))
        ).alias("paid"),
    )

    is_early = col("age") <= LAST_OBSERVED_AGE
    early_payment = when(is_early, col("paid"))
    features = {
        **{
            feature: count_if(is_early & (col("event_name") == name))
            for feature, name in ENGAGEMENT_EVENTS.items()
        },
        "return_day_events": count_if(col("age") == LAST_OBSERVED_AGE),
        "plays_on_ios": signum(count_if(is_early & (col("platform") == "iOS"))),
        "has_paid": signum(count(early_payment)),
        "purchases": count(early_payment),
        "dollars": F.round(total(early_payment)),
    }
    is_conversion = isnotnull("paid") & ~is_early & (col("age") <= LAST_CONVERSION_AGE)
    players = (
        relevant_events.distinct()
        .groupBy(*_PLAYER_KEY)
        .agg(
            bool_or("is_new").alias("is_new"),
            bool_or(is_conversion).alias("converted"),
            *(log1p(feature).alias(name) for name, feature in features.items()),
        )
    )
    return players.where("is_new").drop("is_new")


def score_invalid_purchases(
    records: DataFrame, train_before: date, num_features: int = 2**16
) -> DataFrame:
    """Score attributed purchases dated on or after ``train_before``, whether or not they were validated.

    Publishers, sites and price points are hashed into a fixed number of features, so model size is
    independent of their cardinality, and an unseen or missing value adds nothing to the score.
    """
    status = col("purchase_validation_status")
    price = col("revenue_usd")
    purchases = records.where(col("record_type") == PURCHASE_RECORD).select(
        "log_id",
        (col("event_date") < train_before).alias("is_training"),
        when(status.isin(VERIFIED, INVALID), status == INVALID).alias("invalid"),
        *_PURCHASE_FEATURES,
        price.cast("string").alias("price_point"),
        coalesce_zero(log1p(price)).alias("price_level"),
    )
    purchases = checkpoint(purchases)

    feature_columns = [*_PURCHASE_FEATURES, "price_point", "price_level"]
    encoder = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=num_features
    )
    training = purchases.where("is_training AND invalid IS NOT NULL")
    scored = _score(
        training,
        purchases.where("NOT is_training"),
        "invalid",
        encoder,
        feature_columns,
    )
    return scored.select("log_id", "invalid", "score")


def _score(
    training: DataFrame,
    rows: DataFrame,
    label_column: str,
    encoder: Transformer,
    feature_columns: Sequence[str],
) -> DataFrame:
    """Fit a model of the boolean ``label_column`` on ``training`` and add its probability to ``rows`` as ``score``."""
    num_samples, num_positives = training.agg(
        count("*"), count_if(label_column)
    ).first()
    if num_positives in (0, num_samples):
        return rows.withColumn("score", lit((num_positives + 1) / (num_samples + 2)))

    # Aggregate identical samples into one weighted row. The L2 penalty is equivalent to a unit-variance prior.
    weighted = training.groupBy(
        *feature_columns, col(label_column).cast("double").alias("label")
    ).count()
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / num_samples, standardization=False, tol=1e-4
    )
    model = estimator.setMaxIter(MAX_PASSES).fit(encoder.transform(weighted))
    if model.summary.totalIterations >= MAX_PASSES:
        raise ConvergenceError(
            f"The model of {label_column} still moved after {MAX_PASSES} passes."
        )
    scored = model.transform(encoder.transform(rows))
    # Round to hide floating-point differences in the weights caused by the order of partial sums.
    return scored.withColumn(
        "score", F.round(vector_to_array(col("probability"))[1], 6)
    )
