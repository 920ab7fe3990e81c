"""User lifecycle metrics: acquisition, retention, churn and reactivation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, lead

from quayline.functions.dates import month_label, calendar_months_between
from quayline.operators.joins import lookup_join
from quayline.plans.sessions.activity import Activity, Sessions, with_previous_period


def growth_accounting(activity: Activity) -> DataFrame:
    """Count new, retained, returning and churned users per month.

    An inactive month is included only if it directly follows an active one and there is later activity.
    """
    monthly_counts = (
        with_previous_period(activity.user_months(), "month")
        .groupBy("month")
        .agg(
            count("*").alias("users"),
            expr("count_if(previous IS NULL) AS new"),
            expr("count_if(previous = add_months(month, -1)) AS retained"),
        )
    )
    # Each row feeds its own month and the next, where users who aren't retained count as churned.
    growth_metrics = (
        monthly_counts.withColumn("step", expr("explode(array(0, 1))"))
        .groupBy(add_months("month", "step").alias("month"))
        .agg(
            expr("sum(IF(step = 0, users, 0)) AS user_count"),
            expr("sum(IF(step = 0, new, 0)) AS new_users"),
            expr("sum(IF(step = 0, retained, 0)) AS retained_users"),
            expr("sum(IF(step = 0, users - new - retained, 0)) AS returning_users"),
            expr("sum(IF(step = 0, -retained, users)) AS lost_users"),
        )
    )
    # The window is unpartitioned, but holds only one row per calendar month.
    has_successor = lead("month").over(Window.orderBy("month")).isNotNull()
    return (
        growth_metrics.withColumn("has_successor", has_successor)
        .filter("has_successor")
        .select(month_label("month").alias("date"), *growth_metrics.columns[1:])
    )


def cohort_retention(activity: Activity) -> DataFrame:
    """Compute monthly retention per cohort, where a user's cohort is their first active month."""
    # In both windows, each partition holds at most one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy("userid"))
    cohort_size = F.max("count").over(Window.partitionBy("first_month"))
    return (
        activity.user_months()
        .withColumn("first_month", cohort_month)
        .groupBy("first_month", "month")
        .count()
        .select(
            month_label("first_month").alias("cohort"),
            calendar_months_between("month", "first_month").alias("months_since"),
            col("count").alias("user_count"),
            cohort_size.alias("cohort_size"),
        )
        .withColumn("retention", expr("user_count / cohort_size"))
    )


def get_first_and_last_channel(sessions: Sessions) -> DataFrame:
    """Return each user's first- and last-touch timestamp and channel, with session and channel counts.

    Timestamp ties are broken by channel in ascending order, nulls last.
    """
    active_sessions = sessions.active()
    session_bounds = (
        active_sessions.times.filter("sessionid IS NOT NULL")
        .groupBy("sessionid")
        .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"))
    )
    bounds_aggs = [F.min("started").alias("started"), F.max("ended").alias("ended")]
    # Grouping sets deduplicate channels and sessions in a single shuffle. The session-level rows
    # have a null channel, so sessions are counted in each user's null-channel row.
    channel_stats = (
        lookup_join(
            active_sessions.owners.filter("sessionid IS NOT NULL"),
            session_bounds,
            ["sessionid"],
        )
        .groupingSets(
            [["userid", "channel"], ["userid", "sessionid"]],
            "userid",
            "channel",
            "sessionid",
        )
        .agg(*bounds_aggs)
        .groupBy("userid", "channel")
        .agg(*bounds_aggs, count("sessionid").alias("sessions"))
    )
    user_stats = channel_stats.groupBy("userid").agg(
        F.min("started").alias("first_ts"),
        F.max("ended").alias("last_ts"),
        expr(
            "min(struct(started, channel)) FILTER (WHERE channel IS NOT NULL) AS earliest"
        ),
        expr("""min(struct(TIMESTAMP_NTZ '1970-01-01' - ended, channel, ended))
               FILTER (WHERE channel IS NOT NULL) AS latest"""),
        F.sum("sessions").alias("session_count"),
        count("channel").alias("channel_count"),
    )
    return user_stats.selectExpr(
        "userid",
        "first_ts",
        "IF(earliest.started = first_ts, earliest.channel, NULL) AS first_channel",
        "last_ts",
        "IF(latest.ended = last_ts, latest.channel, NULL) AS last_channel",
        "session_count",
        "channel_count",
    )
