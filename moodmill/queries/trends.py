"""Queries that track sentiment over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.analytics import trends
from moodmill.queries import shared_sql as sql
from moodmill.queries.landed import LandingZone


def daily_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily sentiment per topic with a seven-day moving average."""
    return trends.daily_trend(LandingZone(spark, folder).scored_posts())


_DAILY = f"""{sql.SCORED_POSTS},
    calendar AS (
        SELECT topic, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM dated GROUP BY topic),
    daily AS (
        SELECT topic, day, {sql.SENTIMENT_AGGREGATES}, count(id) AS n, sum(compound_score) AS total,
            first(id ORDER BY compound_score, id) AS worst_id
        FROM calendar LEFT JOIN dated USING (topic, day) GROUP BY topic, day)"""

DAILY_SENTIMENT_TREND_SQL = f"""
    WITH {_DAILY}
    SELECT * EXCLUDE (n, total, worst_id), sum(total) OVER week / sum(n) OVER week AS mean_7d
    FROM daily WINDOW week AS (PARTITION BY topic ORDER BY day ROWS 6 PRECEDING)"""


def negative_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a topic's negative post count spikes above its trailing seven-day baseline."""
    return trends.negative_spikes(LandingZone(spark, folder).scored_posts())


NEGATIVE_SPIKE_ALERTS_SQL = f"""
    WITH {_DAILY},
    baselines AS (
        SELECT *, count(*) OVER week AS days, sum(n_negative) OVER week AS s,
            sum(n_negative * n_negative) OVER week AS q, stddev_pop(n_negative) OVER week AS sd
        FROM daily
        WINDOW week AS (PARTITION BY topic ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
    SELECT topic, day, n_negative, s / 7 AS baseline_mean, sd AS baseline_sd, worst_id
    FROM baselines
    WHERE days = 7 AND n_negative >= 3 AND 7 * n_negative > s
        AND (7 * n_negative - s) * (7 * n_negative - s) > 9 * (7 * q - s * s)"""


def weekly_topic_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank topics by weekly net sentiment and compute the week-over-week rank change."""
    return trends.weekly_ranking(LandingZone(spark, folder).scored_posts())


WEEKLY_TOPIC_RANKING_SQL = f"""
    WITH {sql.SCORED_POSTS},
    weekly AS (
        SELECT date_trunc('week', day)::DATE AS week_start, topic, count(*) AS n,
            sum(sign(compound_score)) / count(*) AS net_sentiment
        FROM dated GROUP BY ALL),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY week_start ORDER BY net_sentiment DESC)::INT AS rank
        FROM weekly)
    SELECT this.*, previous.rank - this.rank AS rank_gain
    FROM ranked this LEFT JOIN ranked previous
    ON previous.topic = this.topic AND previous.week_start = this.week_start - 7"""


def sentiment_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each topic's compound scores and extrapolate one week ahead."""
    return trends.trend_fit(LandingZone(spark, folder).scored_posts())


SENTIMENT_TREND_FIT_SQL = f"""
    WITH {sql.SCORED_POSTS}
    SELECT topic, count(*) AS n,
        if(min(x) < 0, regr_slope(compound_score, x), NULL) AS slope_per_day,
        avg(compound_score) - slope_per_day * avg(x) AS fitted_last,
        fitted_last + 7 * slope_per_day AS fitted_next_week
    FROM (SELECT *, (epoch_us(created_at) - epoch_us(max(created_at) OVER (PARTITION BY topic))) / 864e8 AS x
          FROM dated)
    GROUP BY topic"""
