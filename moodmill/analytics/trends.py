"""Sentiment trends by event time (``created_at``), regardless of when posts were fetched.

Posts are aggregated to one row per topic and period before any window functions are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodmill.functions.polarity import (
    COUNT_COLUMNS,
    POINTS_PER_SCORE,
    class_counts,
    points,
)
from moodmill.operators.salting import salted_join
from moodmill.storage.scratch import materialize

DAYS_PER_WEEK = 7
SECONDS_PER_DAY = 86_400


def filter_dated_posts(scored: DataFrame) -> DataFrame:
    """Keep posts with non-null text and ``created_at``, adding the creation date as ``day``."""
    valid_posts = scored.filter("full_text IS NOT NULL AND created_at IS NOT NULL")
    return valid_posts.withColumn("day", F.to_date("created_at"))


def calendar_day_window(key_col: str, start_offset: int, end_offset: int) -> WindowSpec:
    """Return a range window partitioned by ``key_col``, with inclusive calendar-day offsets from ``day``."""
    return (
        Window.partitionBy(key_col)
        .orderBy(F.unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def daily_trend(scored: DataFrame) -> DataFrame:
    """Compute daily counts, mean score and seven-day rolling mean, filling gaps in each topic's date range."""
    daily = (
        filter_dated_posts(scored)
        .groupBy("topic", "day")
        .agg(*class_counts(), F.count("*").alias("n"), F.sum(points()).alias("points"))
        .withColumn(
            "next_day", F.lead("day").over(Window.partitionBy("topic").orderBy("day"))
        )
    )
    date_range_sql = (
        "posexplode(sequence(day, coalesce(next_day - 1, day))) AS (days_since, date)"
    )
    gap_filled = daily.selectExpr("*", date_range_sql).selectExpr(
        "topic",
        "date AS day",
        *(
            f"IF(days_since = 0, {name}, 0) AS {name}"
            for name in (*COUNT_COLUMNS, "n", "points")
        ),
    )
    rolling_window = calendar_day_window("topic", 1 - DAYS_PER_WEEK, 0)
    rolling_mean = F.try_divide(
        F.sum("points").over(rolling_window), F.sum("n").over(rolling_window)
    )
    return gap_filled.select(
        "topic",
        "day",
        *COUNT_COLUMNS,
        (F.try_divide("points", "n") / POINTS_PER_SCORE).alias("mean_compound"),
        (rolling_mean / POINTS_PER_SCORE).alias("mean_7d"),
    )


def negative_spikes(
    scored: DataFrame, min_posts: int = 3, z_threshold: int = 3
) -> DataFrame:
    """Detect days when a topic's negative post count has a z-score above ``z_threshold`` against the prior week.

    A topic's first week has no baseline and never alerts. ``worst_id`` is the day's lowest-scoring post.
    """
    daily = (
        filter_dated_posts(scored)
        .groupBy("topic", "day")
        .agg(
            F.expr("count_if(polarity = 'negative') AS n_negative"),
            F.expr("min(struct(compound_score, id)).id AS worst_id"),
        )
    )
    baseline_window = calendar_day_window("topic", -DAYS_PER_WEEK, -1)
    negative_count = F.col("n_negative").cast("decimal(15)")
    with_baseline = daily.withColumns(
        {
            "first_day": F.min("day").over(Window.partitionBy("topic")),
            "total": F.zeroifnull(F.sum(negative_count).over(baseline_window)),
            "squares": F.zeroifnull(
                F.sum(negative_count * negative_count).over(baseline_window)
            ),
        }
    )
    # Scale by the window length and square both sides to keep the comparison in integer arithmetic.
    scaled_deviation = f"({DAYS_PER_WEEK} * n_negative - total)"
    scaled_variance = f"({DAYS_PER_WEEK} * squares - total * total)"
    return with_baseline.filter(
        f"n_negative >= {min_posts} AND day >= first_day + {DAYS_PER_WEEK}"
        f" AND {scaled_deviation} > 0 AND {scaled_deviation} * {scaled_deviation} > {z_threshold**2} * {scaled_variance}"
    ).selectExpr(
        "topic",
        "day",
        "n_negative",
        f"double(total) / {DAYS_PER_WEEK} AS baseline_mean",
        f"sqrt({scaled_variance}) / {DAYS_PER_WEEK} AS baseline_sd",
        "worst_id",
    )


def weekly_ranking(scored: DataFrame) -> DataFrame:
    """Rank topics by weekly net sentiment and compute the week-over-week rank gain."""
    net_sentiment_sql = (
        "(count_if(polarity = 'positive') - count_if(polarity = 'negative')) / count(*)"
    )
    weekly = (
        filter_dated_posts(scored)
        .groupBy(F.trunc("day", "week").alias("week_start"), "topic")
        .agg(F.count("*").alias("n"), F.expr(net_sentiment_sql).alias("net_sentiment"))
    )
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("net_sentiment"))
    previous_week_window = (
        Window.partitionBy("topic")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    ranked = weekly.withColumn("rank", F.rank().over(rank_window))
    return ranked.withColumn(
        "rank_gain", F.max("rank").over(previous_week_window) - F.col("rank")
    )


def trend_fit(scored: DataFrame) -> DataFrame:
    """Fit a linear regression of score on time per topic, evaluated at its last post and one week later.

    Time is measured relative to the last post to avoid precision loss from large epoch values.
    """
    posts = materialize(
        filter_dated_posts(scored).select("topic", "created_at", "compound_score")
    )
    latest = materialize(
        posts.groupBy("topic").agg(F.max("created_at").alias("latest"))
    )
    offset_days = F.expr(
        f"double(CAST(created_at - latest AS DECIMAL(20, 6))) / {SECONDS_PER_DAY}"
    )
    fits = (
        salted_join(posts, latest, "topic", spread_by="created_at")
        .groupBy("topic")
        .agg(
            F.count("*").alias("n"),
            F.regr_slope("compound_score", offset_days).alias("slope_per_day"),
            F.regr_intercept("compound_score", offset_days).alias("fitted_last"),
        )
    )
    return fits.selectExpr(
        "*", f"fitted_last + {DAYS_PER_WEEK} * slope_per_day AS fitted_next_week"
    )
