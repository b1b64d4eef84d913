"""Video and channel sentiment analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import mean_score, polarity, sentiment_aggregates
from moodmill.operators.ranking import get_latest_records
from moodmill.operators.scoring import Scorer
from moodmill.operators.sequences import Sequences
from moodmill.sources.videos import ITEM_ORDER, extract_videos


def channel_sentiment(scored: DataFrame) -> DataFrame:
    """Compute counts and mean title score per topic and channel, using the channel's latest name."""
    latest_name = F.max_by("channel_title", F.struct(*ITEM_ORDER)).alias(
        "channel_title"
    )
    valid_videos = scored.filter("channel_id IS NOT NULL AND video_title IS NOT NULL")
    return valid_videos.groupBy("topic", "channel_id").agg(
        latest_name, *sentiment_aggregates()
    )


def title_description_gap(videos: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the video count and mean score difference per topic, title polarity and description polarity."""
    valid_videos = videos.filter("video_title IS NOT NULL AND description IS NOT NULL")
    with_title_score = scorer.compound(valid_videos, "video_title", "title_score")
    return (
        scorer.compound(with_title_score, "description", "description_score")
        .groupBy(
            "topic",
            polarity("title_score").alias("title_polarity"),
            polarity("description_score").alias("description_polarity"),
        )
        .agg(
            F.count("*").alias("n"),
            mean_score("(title_score - description_score)").alias("mean_gap"),
        )
    )


def title_history(responses: DataFrame, scorer: Scorer) -> DataFrame:
    """Build an SCD Type 2 history of video titles, with each version's validity interval and score.

    Observations are sorted by fetch time, so late-arriving responses are ordered correctly.
    Reverting to an earlier title starts a new version.
    """
    order_cols = ["fetched_at", *ITEM_ORDER]
    observations = extract_videos(get_latest_records(responses, ["seq"])).filter(
        "video_title IS NOT NULL"
    )
    is_new_version = "video_title IS DISTINCT FROM title_before"
    versioned = (
        Sequences.of(
            observations.select("video_id", "video_title", *order_cols),
            ["video_id"],
            order_cols,
        )
        .with_previous("video_title", "title_before")
        .with_running_sum(F.expr(f"int({is_new_version})"), "number")
    )
    # Emit an extra row at each title change to close the previous version, avoiding a self-join.
    close_flags_sql = (
        f"explode(IF({is_new_version} AND number > 1, array(0, 1), array(0))) AS closes"
    )
    versions = (
        versioned.rows.selectExpr("*", close_flags_sql)
        .groupBy("video_id", F.expr("int(number - closes) AS version_no"))
        .agg(
            F.expr("any_value(video_title) FILTER (WHERE closes = 0) AS video_title"),
            F.expr("min(fetched_at) AS valid_from"),
            F.expr("min(fetched_at) FILTER (WHERE closes = 1) AS valid_to"),
            F.expr("count_if(closes = 0) AS n_sightings"),
        )
    )
    return scorer.compound(versions, "video_title", "compound_score")
