"""Queries over plain text: sentence splitting, keyword matching and sentiment scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.analytics import mentions, overview
from moodmill.operators import reports, sentences
from moodmill.operators.idioms import IdiomScorer
from moodmill.operators.matching import filter_by_keyword
from moodmill.operators.scoring import score_english
from moodmill.queries.landed import LandingZone
from moodmill.queries.shared_sql import (
    SCORES,
    SENTIMENT_AGGREGATES,
    WATCHED_TOPICS,
    build_label_expr,
    build_dedup_posts_cte,
    build_dedup_videos_cte,
    build_scores_cte,
    build_sentences_cte,
)


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line into numbered sentences."""
    landing = LandingZone(spark, folder)
    return sentences.split_sentences(
        landing.texts("text_lines"), "line_text", landing.rule_words
    )


SPLIT_SENTENCES_SQL = f"WITH {build_sentences_cte('text_lines', 'line_id', 'line_text')} SELECT * FROM sentences"


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching lines for each watched keyword."""
    landing = LandingZone(spark, folder)
    matches = landing.watchlist.match(landing.texts("text_lines"), "line_text")
    return matches.selectExpr("topic", "line_id", "line_text AS text")


KEYWORD_FILTER_SQL = f"""
    WITH {WATCHED_TOPICS}
    SELECT topic, line_id, line_text AS text FROM text_lines JOIN watched ON contains(line_text, topic)"""


def has_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each watched keyword appears in the text, CSV and JSON datasets."""
    landing = LandingZone(spark, folder)
    datasets = {
        "in_text": landing.texts("text_lines").select("line_text"),
        "in_csv": landing.texts("airline_messages").select("message"),
        "in_json": landing.texts("forum_posts").select("body"),
    }
    return mentions.keyword_presence(datasets, landing.watchlist)


HAS_MATCHES_SQL = f"""
    WITH {WATCHED_TOPICS}
    SELECT topic,
        EXISTS (FROM text_lines WHERE contains(line_text, topic)) AS in_text,
        EXISTS (FROM airline_messages WHERE contains(message, topic)) AS in_csv,
        EXISTS (FROM forum_posts WHERE contains(body, topic)) AS in_json
    FROM watched"""


def token_valences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-token valences that contribute to each line's score."""
    landing = LandingZone(spark, folder)
    valences = landing.scorer.explain(landing.texts("text_lines"), "line_text")
    return valences.selectExpr(
        "line_id", "token_no", "token", "double(valence) AS valence"
    )


TOKEN_VALENCES_SQL = f"""
    WITH {build_scores_cte("text_lines", "line_text")}
    SELECT line_id, token_no::INT AS token_no, token, v::DOUBLE AS valence
    FROM text_lines JOIN valences ON scored_text = line_text WHERE v != 0"""


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the compound, positive and negative scores and the polarity of each line."""
    landing = LandingZone(spark, folder)
    return landing.scorer.score(landing.texts("text_lines"), "line_text").drop(
        "line_text"
    )


SCORE_SENTIMENT_SQL = f"""
    WITH {build_scores_cte("text_lines", "line_text")} SELECT line_id, {SCORES}, polarity FROM scored"""


def score_sentiment_idioms(spark: SparkSession, folder: str) -> DataFrame:
    """Score each line with additional rules for emoji, idioms and special-case word usage."""
    landing = LandingZone(spark, folder)
    scorer = IdiomScorer(landing.table("lexicon"), landing.rule_words)
    return scorer.score(landing.texts("text_lines"), "line_text").drop("line_text")


def score_casual_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Score informal text using custom idiom and emoji name lookup tables."""
    landing = LandingZone(spark, folder)
    custom_tables = {name: landing.table(name) for name in ("idioms", "emoji_names")}
    scorer = IdiomScorer(landing.table("lexicon"), landing.rule_words, **custom_tables)
    return scorer.score(landing.texts("casual_lines"), "line_text").drop("line_text")


def score_without_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Score each airline message using the bundled English word lists."""
    messages = (
        LandingZone(spark, folder)
        .texts("airline_messages")
        .select("record_id", "message")
    )
    return score_english(messages, "message").drop("message")


def polarity_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each airline message's compound score and polarity; both are null if the message is null."""
    landing = LandingZone(spark, folder)
    scored = landing.scorer.score(landing.texts("airline_messages"), "message")
    return scored.select("record_id", "airline", "compound_score", "polarity")


POLARITY_LABEL_SQL = f"""
    WITH {build_scores_cte("airline_messages", "message")}
    SELECT record_id, airline, compound_score, polarity FROM scored"""


def polarity_shares(
    spark: SparkSession, folder: str, keyword: str = "tion"
) -> DataFrame:
    """Compute the polarity distribution of sentences containing ``keyword`` across all documents."""
    landing = LandingZone(spark, folder)
    # Filter before splitting: a sentence can only contain the keyword if its document does.
    documents = filter_by_keyword(landing.texts("documents"), keyword)
    sentence_df = sentences.split_sentences(documents, "text", landing.rule_words)
    return reports.polarity_shares(
        landing.scorer.score(filter_by_keyword(sentence_df, keyword)),
        reports.TEXTS,
        by=(),
    )


POLARITY_SHARES_SQL = f"""
    WITH {build_sentences_cte("documents", "doc_id", "text")},
    matches AS (SELECT text FROM sentences WHERE contains(text, 'tion')),
    {build_scores_cte("matches", "text")}
    SELECT polarity,
        row_number() OVER (
            ORDER BY list_position(['positive', 'negative', 'neutral'], polarity))::INT AS slice_no,
        {build_label_expr("Sentences")} AS label, count(*) AS n,
        round_even(100 * count(*) / sum(count(*)) OVER (), 0)::INT AS share_pct
    FROM scored GROUP BY polarity"""


def source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sentiment for each watched keyword across posts, videos and the text, CSV and JSON datasets."""
    landing = LandingZone(spark, folder)
    sentence_df = sentences.split_sentences(
        landing.texts("text_lines"), "line_text", landing.rule_words
    )
    feeds = {
        "posts": landing.current_posts().select("topic", "full_text"),
        "videos": landing.current_videos().select("topic", "video_title"),
    }
    datasets = {
        "txt": sentence_df.select("text"),
        "csv": landing.texts("airline_messages").select("message"),
        "json": landing.texts("forum_posts").select("body"),
    }
    return overview.source_comparison(
        feeds, datasets, landing.watchlist, landing.scorer
    )


SOURCE_COMPARISON_SQL = f"""
    WITH {WATCHED_TOPICS}, {build_dedup_posts_cte("topic, id")}, {build_dedup_videos_cte("topic, video_id")},
    {build_sentences_cte("text_lines", "line_id", "line_text")},
    sourced AS (
        SELECT topic, 'posts' AS source, full_text AS text FROM chosen_posts
        UNION ALL SELECT topic, 'videos', video_title FROM chosen_videos
        UNION ALL SELECT topic, 'txt', text FROM sentences JOIN watched ON contains(text, topic)
        UNION ALL SELECT topic, 'csv', message FROM airline_messages JOIN watched ON contains(message, topic)
        UNION ALL SELECT topic, 'json', body FROM forum_posts JOIN watched ON contains(body, topic)),
    {build_scores_cte("sourced", "text")}
    SELECT topic, source, {SENTIMENT_AGGREGATES}
    FROM (SELECT topic, unnest(['posts', 'videos', 'txt', 'csv', 'json']) AS source FROM watched)
    LEFT JOIN scored USING (topic, source) GROUP BY topic, source"""


def topic_co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence counts, lift and mean sentiment for watched keyword pairs in forum posts."""
    landing = LandingZone(spark, folder)
    return mentions.co_mentions(
        landing.texts("forum_posts"), "body", landing.watchlist, landing.scorer
    )


TOPIC_CO_MENTIONS_SQL = f"""
    WITH {WATCHED_TOPICS}, {build_scores_cte("forum_posts", "body")},
    mentions AS (
        SELECT record_id, topic, compound_score, count(*) OVER (PARTITION BY topic) AS n
        FROM scored JOIN watched ON contains(body, topic))
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_both,
        count(*) * (SELECT count(body) FROM forum_posts) / (a.n * b.n) AS lift,
        avg(a.compound_score) AS mean_compound
    FROM mentions a JOIN mentions b ON a.record_id = b.record_id AND a.topic < b.topic
    GROUP BY a.topic, b.topic, a.n, b.n"""


def keyword_sentence_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean score of sentences containing a keyword with the score of the full forum post."""
    landing = LandingZone(spark, folder)
    return mentions.keyword_sentences(
        landing.texts("forum_posts"),
        "record_id",
        "body",
        landing.watchlist,
        landing.scorer,
        landing.rule_words,
    )


KEYWORD_SENTENCE_SENTIMENT_SQL = f"""
    WITH {WATCHED_TOPICS}, {build_sentences_cte("forum_posts", "record_id", "body")},
    both_kinds AS (SELECT text FROM sentences UNION SELECT body FROM forum_posts),
    {build_scores_cte("both_kinds", "text")}
    SELECT topic, record_id, count(*) AS n_sentences, avg(part.compound_score) AS sentence_compound,
        any_value(whole.compound_score) AS whole_compound
    FROM sentences JOIN watched ON contains(text, topic) JOIN forum_posts USING (record_id)
    JOIN scores part ON part.scored_text = text JOIN scores whole ON whole.scored_text = body
    GROUP BY topic, record_id"""
