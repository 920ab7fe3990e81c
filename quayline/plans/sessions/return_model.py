"""Predict which existing users will be active in the next month."""

from datetime import date, datetime, time

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    expr,
    lit,
    to_date,
    when,
)

from quayline.operators.classify import with_probability
from quayline.operators.reuse import materialize
from quayline.plans.sessions.activity import Sessions

# Aggregates over a user's active days, where ``age`` is the number of days before the cutoff.
_FEATURES = {
    "days_away": "min(age)",
    "days_known": "max(age)",
    "days_active": "count(age)",
    "days_active_7": "count_if(age <= 7)",
    "days_active_30": "count_if(age <= 30)",
    "days_active_90": "count_if(age <= 90)",
    "visits_overdue": "min(age) * count(age) / (max(age) - min(age) + 30)",
}


def predict_return(sessions: Sessions, cutoff: date) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` is active in the month after it.

    The model is trained on features as of one month earlier, so its labels are known by the
    cutoff. No data at or after the cutoff is read.
    """
    history = sessions.active().before(datetime.combine(cutoff, time.min))
    session_days = history.times.groupBy("sessionid", to_date("ts").alias("day")).agg(
        F.max("ts").alias("ts")
    )
    user_days = materialize(
        session_days.join(
            history.owners.select("sessionid", "userid").distinct(), "sessionid"
        )
        .groupBy("userid", "day")
        .agg(F.max("ts").alias("ts")),
        "user-days",
    )
    train_cutoff = add_months(lit(cutoff), -1)
    train_df = _build_user_features_as_of(
        user_days, train_cutoff, (F.max("day") >= train_cutoff).alias("label")
    )
    inference_df = _build_user_features_as_of(
        user_days,
        lit(cutoff),
        F.max("ts").alias("last_seen"),
        count("*").alias("active_days"),
    )
    predictions = with_probability(
        inference_df, train_df, "p_active", regularization=0.001
    )
    return predictions.select("userid", "last_seen", "active_days", "p_active")


def _build_user_features_as_of(
    user_days: DataFrame, cutoff: Column, *extra_aggs: Column
) -> DataFrame:
    """Build features for users seen before ``cutoff``, plus ``extra_aggs`` over all their active days."""
    features = [
        expr(f"log1p({formula}) AS {name}") for name, formula in _FEATURES.items()
    ]
    user_features = (
        user_days.withColumn("age", when(col("day") < cutoff, datediff(cutoff, "day")))
        .groupBy("userid")
        .agg(*features, *extra_aggs)
        .filter("days_known IS NOT NULL")
    )
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        user_features
    )
