"""Shared common table expressions (CTEs) used to build the DuckDB SQL for each query."""

from __future__ import annotations

# The characters with the Unicode property White_Space.
_WHITESPACE_CHARS = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

SCORES = "compound_score, positive_score, negative_score"
POST_COLUMNS = (
    'tweet_id, full_text, "user", retweet_count, favorite_count, lang, retweeted'
)
VIDEO_COLUMNS = "video_id, video_title, description, channel_title"
POLARITY_COUNTS = """count(*) FILTER (polarity = 'positive') AS n_positive,
    count(*) FILTER (polarity = 'negative') AS n_negative,
    count(*) FILTER (polarity = 'neutral') AS n_neutral"""
SENTIMENT_AGGREGATES = f"{POLARITY_COUNTS}, avg(compound_score) AS mean_compound"
IS_TERM = r"regexp_full_match(word, '\p{L}+') AND kind IS NULL"


def build_tokens_cte(source: str, text_col: str, lexicon: str = "lexicon") -> str:
    """Build the ``tokens`` CTE: tokenize each distinct ``text_col`` value and look up valence and kind."""
    return rf"""
    texts AS (SELECT DISTINCT {text_col} AS scored_text FROM {source} WHERE {text_col} IS NOT NULL),
    pieces AS (
        SELECT scored_text, unnest(parts) AS piece, generate_subscripts(parts, 1) AS token_no
        FROM (SELECT scored_text, regexp_extract_all(scored_text, '[^{_WHITESPACE_CHARS}]+') AS parts FROM texts)),
    stripped AS (
        SELECT scored_text, token_no, if(length(core) < 3, piece, core) AS token
        FROM (SELECT *, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core
              FROM pieces)),
    tokens AS (
        SELECT s.*, lower(s.token) AS word, l.valence::DECIMAL(16, 10) AS listed, r.kind
        FROM stripped s
        LEFT JOIN {lexicon} l ON l.token = lower(s.token)
        LEFT JOIN rule_words r ON r.word = lower(s.token))"""


def build_scores_cte(source: str, text_col: str, lexicon: str = "lexicon") -> str:
    """Build the ``tokens``, ``valences`` and ``scored`` CTEs, which add scores and polarity to ``source``."""
    modifier_ctes = ",".join(
        f"""
    step{offset} AS (
        SELECT * REPLACE (((v + sign(v) * {weight} * lag(shift, {offset}, 0) OVER sentence)
            ::DECIMAL(16, 10) * lag(flip, {offset}, 1) OVER sentence)::DECIMAL(16, 10) AS v)
        FROM step{offset - 1} WINDOW sentence AS (PARTITION BY scored_text ORDER BY token_no))"""
        for offset, weight in ((1, 1), (2, 0.95), (3, 0.9))
    )
    return rf"""{build_tokens_cte(source, text_col, lexicon)},
    roles AS (
        SELECT *,
            regexp_matches(token, '\p{{Lu}}') AND NOT regexp_matches(token, '\p{{Ll}}') AS capitals,
            if(kind IN ('booster', 'dampener'), 0, coalesce(listed, 0)) AS base,
            CASE WHEN listed IS NOT NULL THEN 0 WHEN kind = 'booster' THEN 0.293
                 WHEN kind = 'dampener' THEN -0.293 ELSE 0 END::DECIMAL(4, 3) AS shift,
            if(listed IS NULL AND (kind = 'negator' OR contains(word, 'n''t')), -0.74, 1)
                ::DECIMAL(3, 2) AS flip
        FROM tokens),
    step0 AS (
        SELECT *, min(if(word = 'but', token_no, NULL)) OVER whole AS but_no,
            (base + sign(base) * if(capitals AND bool_or(NOT capitals) OVER whole, 0.733, 0))
                ::DECIMAL(16, 10) AS v
        FROM roles WINDOW whole AS (PARTITION BY scored_text)),{modifier_ctes},
    valences AS (
        SELECT scored_text, token_no, token, word,
            (v * CASE WHEN token_no < but_no THEN 0.5 WHEN token_no > but_no THEN 1.5 ELSE 1.0 END)
                ::DECIMAL(16, 10) AS v
        FROM step3),
    masses AS (
        SELECT scored_text, coalesce(sum(v), 0) AS net,
            coalesce(sum(v + 1) FILTER (v > 0), 0) AS up,
            coalesce(sum(1 - v) FILTER (v < 0), 0) AS down,
            count(*) FILTER (v = 0) AS flat,
            len(string_split(scored_text, '?')) - 1 AS questions,
            0.292 * least(len(string_split(scored_text, '!')) - 1, 4) + CASE
                WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS e
        FROM texts LEFT JOIN valences USING (scored_text) GROUP BY scored_text),
    emphasised AS (
        SELECT scored_text, (net + sign(net) * e)::DOUBLE AS s,
            ((up + if(up > down, e, 0)) * 10000000000)::HUGEINT AS p,
            ((down + if(down > up, e, 0)) * 10000000000)::HUGEINT AS n,
            greatest(p + n + flat * 10000000000, 1) AS total
        FROM masses),
    scores AS (
        SELECT scored_text, round(s / sqrt(s * s + 15), 4) + 0.0 AS compound_score,
            (2000 * p + total) // (2 * total) / 1000 AS positive_score,
            (2000 * n + total) // (2 * total) / 1000 AS negative_score,
            CASE sign(compound_score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative'
                ELSE 'neutral' END AS polarity
        FROM emphasised),
    scored AS (SELECT * FROM {source} LEFT JOIN scores ON scored_text = {text_col})"""


def build_sentences_cte(source: str, key: str, text_col: str) -> str:
    """Build the ``sentences`` CTE: split ``text_col`` into rows of ``key``, ``sentence_no`` and ``text``."""
    return rf"""
    spaced_words AS (
        SELECT {key}, unnest(parts) AS part, generate_subscripts(parts, 1) AS word_no
        FROM (SELECT {key}, regexp_extract_all({text_col}, '[^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]*') AS parts
              FROM {source})),
    sentence_ends AS (
        SELECT *, regexp_extract(part, '[^{_WHITESPACE_CHARS}]+') AS bare,
            regexp_matches(part, '[\r\n]') OR regexp_matches(bare, '[.!?]["'')]*$')
                AND lower(bare) NOT IN (SELECT word FROM rule_words WHERE kind = 'abbreviation') AS ends
        FROM spaced_words),
    sentences AS (
        SELECT {key}, sentence_no::INT AS sentence_no,
            regexp_replace(string_agg(part, '' ORDER BY word_no), '[{_WHITESPACE_CHARS}]+$', '') AS text
        FROM (SELECT *, 1 + sum(ends::INT) OVER (PARTITION BY {key} ORDER BY word_no) - ends::INT
                  AS sentence_no
              FROM sentence_ends)
        GROUP BY {key}, sentence_no)"""


def build_dedup_posts_cte(
    keys: str, order: str = "seq DESC", source: str = "posts"
) -> str:
    """Build the ``chosen_posts`` CTE: keep the first row per key by ``order`` and flatten the author fields."""
    return f"""
    chosen_posts AS (
        SELECT * REPLACE (retweeted::VARCHAR AS retweeted), id::VARCHAR AS tweet_id,
            author.name AS "user", author.screen_name AS screen_name
        FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"""


def scored_posts_per(keys: str, order: str = "seq DESC") -> str:
    """Build the CTEs ``scored`` (one scored post per key) and ``dated`` (those with non-null text and ``day``)."""
    return f"""{build_dedup_posts_cte(keys, order)}, {build_scores_cte("chosen_posts", "full_text")},
    dated AS (
        SELECT *, created_at::DATE AS day FROM scored
        WHERE full_text IS NOT NULL AND created_at IS NOT NULL)"""


SCORED_POSTS = scored_posts_per("topic, id")

VIDEO_ITEMS = """
    items AS (
        SELECT seq, topic, fetched_at, item_no::INT AS item_no, item.etag AS etag,
            item.id.video_id AS video_id, item.snippet.title AS video_title,
            item.snippet.description AS description, item.snippet.channel_title AS channel_title,
            item.snippet.channel_id AS channel_id
        FROM (SELECT seq, topic, fetched_at, unnest(video_items) AS item,
                  generate_subscripts(video_items, 1) AS item_no
              FROM video_responses))"""


def build_dedup_videos_cte(keys: str) -> str:
    """Build the ``chosen_videos`` CTE: drop non-video items and keep the latest row per key."""
    return f"""{VIDEO_ITEMS},
    chosen_videos AS (
        SELECT * FROM items WHERE video_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY seq DESC, item_no DESC) = 1)"""


SCORED_VIDEOS = f"{build_dedup_videos_cte('topic, video_id')}, {build_scores_cte('chosen_videos', 'video_title')}"

WATCHED_TOPICS = "watched AS (SELECT topic FROM topics WHERE topic != '')"


def build_label_expr(label_suffix: str) -> str:
    return f"upper(polarity[1]) || polarity[2:] || ' {label_suffix}'"


def build_summary_query(label_suffix: str, tiebreaker: str, columns: str) -> str:
    """Build a query that selects polarity shares and top examples per topic from ``scored``."""
    return f"""
    SELECT topic, polarity, {build_label_expr(label_suffix)} AS label, n,
        round_even(100 * n / total, 0)::INT AS share_pct, coalesce(rank, 0)::INT AS rank,
        {columns}, compound_score
    FROM (
        SELECT topic, polarity, count(*) AS n, sum(count(*)) OVER (PARTITION BY topic) AS total
        FROM scored WHERE polarity IS NOT NULL GROUP BY topic, polarity)
    LEFT JOIN (
        SELECT *, row_number() OVER (
            PARTITION BY topic, polarity ORDER BY abs(compound_score) DESC, {tiebreaker}) AS rank
        FROM scored WHERE compound_score != 0 QUALIFY rank <= 5) USING (topic, polarity)"""


def _json_field(path: str, json_types: str, sql_type: str) -> str:
    value_expr = f"try_cast(json_extract_string(document, '$.{path}') AS {sql_type})"
    return f"if(json_type(document, '$.{path}') IN ({json_types}), {value_expr}, NULL)"


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"

PARSED_DOCUMENTS = f"""
    parsed_documents AS (
        SELECT seq, topic, payload, json_type(document) IS DISTINCT FROM 'OBJECT' AS malformed,
            {_json_field("id", _JSON_INTEGER_TYPES, "BIGINT")} AS id,
            id::VARCHAR AS tweet_id,
            {_json_field("full_text", "'VARCHAR'", "VARCHAR")} AS full_text,
            {_json_field("user.name", "'VARCHAR'", "VARCHAR")} AS "user",
            {_json_field("retweet_count", _JSON_INTEGER_TYPES, "INT")} AS retweet_count,
            {_json_field("favorite_count", _JSON_INTEGER_TYPES, "INT")} AS favorite_count,
            {_json_field("lang", "'VARCHAR'", "VARCHAR")} AS lang,
            {_json_field("retweeted", "'BOOLEAN'", "VARCHAR")} AS retweeted
        FROM (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM post_documents))"""
