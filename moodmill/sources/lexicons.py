"""Load lexicons and rule words, and apply lexicon edits."""

from __future__ import annotations

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.sql import typed_literal
from moodmill.operators.ranking import get_latest_records
from moodmill.sources import schemas

MAX_VALENCE = 4
MAX_AFINN_RATING = 5

# Default English rule words by kind, used when no custom list is provided.
ENGLISH_RULE_WORDS = {
    "booster": """absolutely amazingly completely considerably deeply enormously entirely especially
        exceptionally extremely fully greatly highly hugely incredibly intensely more most
        particularly quite really remarkably so thoroughly totally tremendously truly utterly very""",
    "dampener": """almost barely faintly hardly kinda less little marginally mildly occasionally
        partly scarcely slightly somewhat sorta""",
    "negator": """aint arent cannot cant couldnt despite didnt doesnt dont hadnt hasnt havent isnt
        neither never none nor not nothing nowhere rarely seldom shouldnt wasnt werent without wont
        wouldnt""",
    "abbreviation": """a.m. approx. capt. dept. dr. e.g. i.e. inc. jr. ltd. mr. mrs. ms. p.m. prof.
        sr. st. u.s. vs.""",
    "stop": """a about after an and are as at be but by for from had has have he her his i if in is
        it its me my of on or our she than that the their then there they this to was we were what
        when will with you your""",
}


def english_rule_words(spark: SparkSession) -> DataFrame:
    """Return the built-in rule words as a DataFrame of ``word`` and ``kind``."""
    rows = [
        {"word": word, "kind": kind}
        for kind, words in ENGLISH_RULE_WORDS.items()
        for word in words.split()
    ]
    return spark.sql(
        f"SELECT inline({typed_literal(rows, f'array<struct<{schemas.RULE_WORDS}>>')})"
    )


def english_lexicon(spark: SparkSession) -> DataFrame:
    """Load Nielsen's AFINN word list bundled with Spark and scale its ratings to valences."""
    spark_homes = (resources.files("pyspark"), Path(os.environ.get("SPARK_HOME", ".")))
    afinn_paths = [
        path
        for home in spark_homes
        if (path := home / "data" / "streaming" / "AFINN-111.txt").is_file()
    ]
    if not afinn_paths:
        raise ValueError(
            "This installation of Spark lacks its AFINN word list, so a lexicon must be given."
        )
    entries = (
        line.split("\t")
        for line in afinn_paths[0].read_text(encoding="utf-8").splitlines()
    )
    valences = {
        token: int(rating) * MAX_VALENCE / MAX_AFINN_RATING for token, rating in entries
    }
    return spark.sql(
        f"SELECT explode({typed_literal(valences, 'map<string,double>')}) AS (token, valence)"
    )


def read_word_list(
    spark: SparkSession, path: str, max_rating: float = MAX_VALENCE
) -> DataFrame:
    """Read a lexicon from tab-separated tokens and ratings, the format of most published lists.

    Ratings are scaled so that ``max_rating`` maps to a valence of 4. Extra fields are ignored, and
    the ratings of duplicate tokens are averaged.
    """
    reader = spark.read.schema(schemas.LEXICON).options(sep="\t", quote="")
    valence = F.round(F.avg("valence") * MAX_VALENCE / max_rating, 3)
    return reader.csv(path).dropna().groupBy("token").agg(valence.alias("valence"))


def apply_edits(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each token's latest edit to the lexicon: upsert its valence, or delete it if the valence is null."""
    latest_edits = get_latest_records(edits, ["token"], ["edit_id"]).select(
        "token", "valence"
    )
    unchanged = lexicon.join(edits, "token", "left_anti").select("token", "valence")
    return unchanged.union(latest_edits.filter("valence IS NOT NULL"))
