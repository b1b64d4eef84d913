"""Explicit schemas for the landed tables, so reads never need schema inference."""

# One row per post per keyword search delivery. Rows with the same `seq` are duplicates.
POSTS = """seq bigint, topic string, fetched_at timestamp_ntz, id bigint, created_at timestamp_ntz,
    full_text string, author struct<screen_name: string, name: string, followers_count: int>,
    retweet_count int, favorite_count int, lang string, retweeted boolean, in_reply_to_id bigint,
    entities struct<hashtags: array<string>, mentions: array<string>>"""

# Posts as raw, unparsed JSON.
POST_DOCUMENTS = "seq bigint, topic string, fetched_at timestamp_ntz, payload string"

# The fields extracted from a post payload. Extra fields are allowed and ignored.
POST_PAYLOAD = """id bigint, created_at timestamp_ntz, full_text string,
    `user` struct<screen_name: string, name: string, followers_count: int>,
    retweet_count int, favorite_count int, lang string, retweeted boolean, in_reply_to_id bigint,
    entities struct<hashtags: array<string>, mentions: array<string>>"""

VIDEO_ITEM = """etag string, id struct<kind: string, video_id: string>,
    snippet struct<published_at: timestamp_ntz, channel_id: string, channel_title: string,
        title: string, description: string>"""

# One row per video search response.
VIDEO_RESPONSES = f"""seq bigint, topic string, fetched_at timestamp_ntz,
    video_items array<struct<{VIDEO_ITEM}>>"""

# Video search responses as raw, unparsed JSON.
VIDEO_DOCUMENTS = "seq bigint, topic string, payload string"

# One row per request to analyse a file; `body` holds the full file content.
UPLOADS = "upload_id bigint, file_name string, keyword string, uploaded_at timestamp_ntz, body string"

LEXICON = "token string, valence double"
RULE_WORDS = "word string, kind string"

BY_TABLE_NAME = {
    "posts": POSTS,
    "post_documents": POST_DOCUMENTS,
    "video_responses": VIDEO_RESPONSES,
    "uploads": UPLOADS,
    "text_lines": "line_id bigint, line_text string",
    "airline_messages": """record_id bigint, id bigint, airline string, created timestamp_ntz,
        message string, rating string""",
    "forum_posts": "record_id bigint, body string, forum string, id bigint, meta struct<flair: string>",
    "documents": "doc_id bigint, text string",
    "topics": "topic string, sector string",
    "lexicon": LEXICON,
    "rule_words": RULE_WORDS,
    "lexicon_edits": "edit_id bigint, token string, valence double",
    "casual_lines": "line_id bigint, line_text string",
    "idioms": "phrase string, valence double",
    "emoji_names": "emoji string, emoji_name string",
}
