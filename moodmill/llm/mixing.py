"""Mix sources to target weights by sampling token blocks, using only built-in Spark functions.

1. Each source's documents are concatenated and split into fixed-length blocks.
2. Every slot of every output shard samples a source, so a shard's source counts are multinomial.
3. A source's draws are numbered across shards. Draws beyond its target are dropped and any shortfall
   is assigned to random shards, so the total sampled from each source is deterministic.
4. A draw's number determines an epoch and an index into that epoch's pseudorandom permutation of the
   source's blocks. No block repeats until all others have been sampled.
5. Draws are joined to document segments on the block index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm.frames import (
    WHITE_SPACE,
    WORD,
    column,
    join_null_safe,
    pack_row,
    unpack_row,
)
from moodmill.operators.sequences import Sequences
from moodmill.storage.scratch import materialize, materialize_with_metrics

PERMUTATION_STEPS = 48
TICKETS_PER_PAGE = 64
PAGES_PER_BOOK = 4096

_SPACED_WORD = f"{WORD}[{WHITE_SPACE}]*"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` selected by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """

    def apply_round(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PERMUTATION_STEPS)), index.cast("long"), apply_round
    )


@dataclass(frozen=True)
class Corpus:
    """Corpus metadata: each document's ``id``, ``source`` and ``size``, and each source's ``source_size``.

    ``fingerprint`` distinguishes different rows with the same id. ``source_no`` numbers the sources
    from 1 in code point order, nulls last.
    """

    documents: DataFrame
    sources: DataFrame

    @classmethod
    def measure(
        cls,
        docs: DataFrame,
        size: Column,
        id_column: str = "doc_id",
        source_column: str = "source",
    ) -> Corpus:
        """Compute document and source sizes in a single pass over ``docs``.

        ``size`` is a row's token count; null and negative values count as 0. Every row is a document,
        including duplicates and rows with a null id. A null source is treated like any other source.
        """
        documents = materialize(
            docs.select(
                column(id_column).alias("id"),
                _fingerprint(docs).alias("fingerprint"),
                column(source_column).cast("string").alias("source"),
                F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            )
        )
        aggregations = F.sum("size").alias("source_size"), F.count("*").alias(
            "n_documents"
        )
        sources = (
            documents.groupBy("source")
            .agg(*aggregations)
            .withColumn("unnamed", F.col("source").isNull())
        )
        numbered = Sequences.of(sources, [], ["unnamed", "source"]).with_running_sum(
            F.lit(1), "source_no"
        )
        return cls(documents, materialize(numbered.rows.drop("unnamed")))


@dataclass(frozen=True)
class Mix:
    """A sampled data mixture.

    Each row of ``pieces`` is a document segment of ``length`` tokens starting at token ``skip``,
    placed at ``position`` in the block at ``slot`` of ``shard``. ``epoch`` counts passes over a source.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return every document's ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``."""
        sampled_counts = self.pieces.groupBy("source_no", "offset", "size").agg(
            F.sum("length").alias("taken")
        )
        return self.documents.join(
            sampled_counts, ["source_no", "offset", "size"], "left"
        ).select(
            "id",
            "source",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def blocks(self, docs: DataFrame, tokens: Column) -> DataFrame:
        """Return each block's ``shard``, ``slot``, ``source`` and ``tokens``.

        ``docs`` must be the input to :meth:`Corpus.measure`. Partial blocks occur only at the end of
        a source's epoch or when its target is reached.
        """
        rows = docs.select(
            _fingerprint(docs).alias("fingerprint"), tokens.alias("tokens")
        )
        token_slice = F.slice(
            "tokens", F.col("skip").cast("int") + 1, F.col("length").cast("int")
        )
        pieces = (
            self._with_pieces(rows)
            .select("tokens", F.inline("pieces"))
            .withColumn("tokens", token_slice)
        )
        sorted_pieces = F.sort_array(F.collect_list(F.struct("position", "tokens")))
        return pieces.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_pieces["tokens"]).alias("tokens")
        )

    def texts(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return one row per sampled document and epoch, with the text reduced to the sampled words.

        ``docs`` must have been measured with :func:`word_count`. Fully sampled texts are unchanged.
        """
        text = F.col("row")[text_column]
        samples = (
            self._with_pieces(pack_row(docs, fingerprint=_fingerprint(docs)))
            .selectExpr("*", "explode(array_distinct(pieces.epoch)) AS epoch")
            .selectExpr("row", "filter(pieces, p -> p.epoch = epoch) AS pieces")
            .selectExpr(
                "*",
                "aggregate(pieces, 0L, (n, p) -> n + p.length) = pieces[0].size AS whole",
            )
            .withColumn(
                "words",
                F.when(
                    ~F.col("whole"), F.regexp_extract_all(text, F.lit(_SPACED_WORD), 0)
                ),
            )
        )
        sampled_words = F.expr(
            "flatten(transform(pieces, p -> slice(words, int(p.skip) + 1, int(p.length))))"
        )
        return unpack_row(
            samples,
            {
                text_column: F.when(F.col("whole"), text).otherwise(
                    F.array_join(sampled_words, "")
                )
            },
        )

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by fingerprint and join them to each document's pieces, sorted in text order."""
        piece = F.struct(
            "skip", "length", "size", "epoch", "shard", "slot", "position", "source"
        )
        pieces = self.pieces.groupBy("fingerprint", "offset").agg(
            F.sort_array(F.collect_list(piece)).alias("pieces")
        )
        row_number = F.row_number().over(
            Window.partitionBy("fingerprint").orderBy("fingerprint")
        )
        return (
            rows.withColumn("copy", row_number)
            .filter("copy = 1")
            .join(pieces.drop("offset"), "fingerprint")
        )


@dataclass(frozen=True)
class Mixer:
    """Samples ``share`` times a corpus's token count, with at most ``max_epochs`` passes over any source."""

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 1024
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The share cannot be negative, and epochs, blocks and shards cannot be empty."
            )

    def mix(self, corpus: Corpus, weights: DataFrame) -> Mix:
        """Sample each source up to its target, rounded to whole tokens. The result is deterministic.

        ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are excluded.
        An empty corpus produces an empty mix.
        """
        sources, metrics = materialize_with_metrics(
            self._quotas(corpus, weights), draws="sum(quota)"
        )
        documents = materialize(self._laid_out(corpus.documents, sources))
        draws = self._draws(sources.filter("quota > 0"), metrics["draws"] or 0)
        block_size = self.block_tokens
        spans = documents.filter("size > 0").selectExpr(
            "*",
            f"explode(sequence(offset div {block_size}, (offset + size - 1) div {block_size})) AS block",
        )
        pieces = (
            spans.join(draws, ["source_no", "block"])
            .withColumn(
                "position", F.expr(f"greatest(offset - block * {block_size}, 0)")
            )
            .withColumn("skip", F.expr(f"greatest(block * {block_size} - offset, 0)"))
            .withColumn("length", F.expr("least(size - skip, filled - position)"))
        )
        return Mix(
            documents,
            pieces.filter("length > 0").drop("source_size", "target", "filled"),
        )

    def targets(self, corpus: Corpus, weights: DataFrame) -> DataFrame:
        """Compute each source's ``target`` token count by weight, redistributing the excess of capped sources.

        Uses water-filling: uncapped sources all get the same tokens per unit of weight, and capping a
        source raises that rate for the rest. This repeats, at one aggregation per iteration, until no
        more sources are capped.
        """
        source_weights = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources, metrics = materialize_with_metrics(
            join_null_safe(corpus.sources, source_weights, ["source"], "left")
            .fillna({"weight": 0})
            .withColumn(
                "cap", F.expr(f"IF(weight > 0, source_size * {self.max_epochs}, 0)")
            ),
            tokens="zeroifnull(sum(source_size))",
            weight="sum(weight)",
            open="count_if(weight > 0)",
        )
        tokens_per_weight = 0.0
        capped_tokens = 0
        uncapped_weight = metrics["weight"]
        n_uncapped = metrics["open"]
        while n_uncapped:
            tokens_per_weight = (
                self.share * metrics["tokens"] - capped_tokens
            ) / uncapped_weight
            prev_n_uncapped = n_uncapped
            is_uncapped = F.col("cap") > F.col("weight") * tokens_per_weight
            capped_tokens, uncapped_weight, n_uncapped = sources.select(
                F.sum(F.when(is_uncapped, 0).otherwise(F.col("cap"))),
                F.sum(F.when(is_uncapped, F.col("weight"))),
                F.count_if(is_uncapped),
            ).first()
            if n_uncapped >= prev_n_uncapped:
                break
        target = F.least(
            F.col("cap").cast("double"), F.col("weight") * tokens_per_weight
        )
        return sources.select(*corpus.sources.columns, target.alias("target"))

    def _quotas(self, corpus: Corpus, weights: DataFrame) -> DataFrame:
        """Compute each source's number of ``blocks``, its ``quota`` of draws and its sampling range.

        For weighted sampling, a source is assigned ``quota`` consecutive integers from ``first_ticket``.
        """

        def block_count_sql(tokens: str) -> str:
            return f"(({tokens} + {self.block_tokens - 1}) div {self.block_tokens})"

        quota_sql = f"(wanted div source_size) * blocks + {block_count_sql('wanted % source_size')}"
        quotas = (
            self.targets(corpus, weights)
            .selectExpr(
                "*",
                "bigint(round(target)) AS wanted",
                f"{block_count_sql('source_size')} AS blocks",
            )
            .withColumn("quota", F.expr(f"IF(wanted = 0, 0, {quota_sql})"))
        )
        return _with_prefix_sum(quotas, "quota", [], "source_no", "first_ticket")

    def _laid_out(self, documents: DataFrame, sources: DataFrame) -> DataFrame:
        """Order each source's documents pseudorandomly and add their token ``offset`` within the source.

        The prefix sum has two levels, so a window partition holds only about sqrt(n) of a source's n documents.
        """
        source_stats = sources.select(
            "source", "source_no", "source_size", "target", "n_documents"
        )
        bucketed = materialize(
            join_null_safe(documents, source_stats, ["source"])
            .withColumn("place", F.xxhash64("fingerprint", F.lit(self.seed)))
            .withColumn("pile", F.expr("pmod(place, ceil(sqrt(n_documents)))"))
        )
        buckets = bucketed.groupBy("source_no", "pile").agg(F.sum("size").alias("size"))
        buckets = buckets.select(
            "source_no",
            "pile",
            _window_prefix_sum("size", ["source_no"], "pile").alias("pile_offset"),
        )
        offset = F.col("pile_offset") + _window_prefix_sum(
            "size", ["source_no", "pile"], "place"
        )
        with_offsets = bucketed.join(buckets, ["source_no", "pile"]).withColumn(
            "offset", offset
        )
        return with_offsets.drop("n_documents", "place", "pile", "pile_offset")

    def _counts(self, sources: DataFrame, n_slots: int) -> DataFrame:
        """Sample a source for every slot and return the multinomial ``count`` per source and shard."""
        samples = sources.sparkSession.range(n_slots).selectExpr(
            f"id div {self.shard_blocks} AS shard",
            f"pmod(xxhash64(id, {self.seed}), {max(n_slots, 1)}L) AS ticket",
        )
        return (
            samples.withColumn("page", F.expr(f"ticket div {TICKETS_PER_PAGE}"))
            .join(_explode_pages(sources), "page")
            .filter("ticket >= first_ticket AND ticket < first_ticket + quota")
            .groupBy("source_no", "shard")
            .count()
        )

    def _draws(self, sources: DataFrame, n_slots: int) -> DataFrame:
        """Assign a ``block`` to each ``slot`` of each ``shard``; ``filled`` is the number of its tokens used."""
        n_shards = max(math.ceil(n_slots / self.shard_blocks), 1)
        counts = _with_prefix_sum(
            self._counts(sources, n_slots), "count", ["source_no"], "shard", "first"
        )
        # The prefix sum co-locates a source's counts, so repartition before exploding to one row per draw.
        counts = materialize(counts.repartition("source_no", "shard"))
        initial_draws = counts.selectExpr(
            "source_no", "shard", "explode(sequence(first, first + count - 1)) AS draw"
        )
        shortfall_draws = (
            sources.join(
                counts.groupBy("source_no").agg(F.sum("count").alias("drawn")),
                "source_no",
                "left",
            )
            .filter("zeroifnull(drawn) < quota")
            .selectExpr(
                "source_no", "explode(sequence(zeroifnull(drawn), quota - 1)) AS draw"
            )
            .withColumn(
                "shard",
                F.expr(f"pmod(xxhash64(source_no, draw, {self.seed}), {n_shards}L)"),
            )
        )
        draws = (
            initial_draws.unionByName(shortfall_draws)
            .join(sources, "source_no")
            .filter("draw < quota")
        )
        draws = draws.selectExpr(
            "*", "draw div blocks AS epoch", "draw % blocks AS turn"
        )

        # A source's partial block comes last in each epoch, so the token count before any draw is known.
        block_size = self.block_tokens
        epoch_position = F.col("turn")
        full_blocks = F.expr(f"source_size div {block_size}")
        key = F.xxhash64("source", "epoch", F.lit(self.seed))
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(key, epoch_position), "source_no", "draw"
        )
        return draws.select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source_no",
            "epoch",
            F.when(
                epoch_position < full_blocks,
                permute_index(epoch_position, full_blocks, key),
            )
            .otherwise(epoch_position)
            .alias("block"),
            F.expr(
                f"least({block_size}, least(source_size, wanted - epoch * source_size) - turn * {block_size}) AS filled"
            ),
        )


def _fingerprint(docs: DataFrame) -> Column:
    """Return a 128-bit digest of the entire row, regardless of column types."""
    return F.unhex(
        F.md5(
            F.to_json(
                F.struct(*map(column, docs.columns)), {"ignoreNullFields": "false"}
            )
        )
    )


def _explode_pages(sources: DataFrame) -> DataFrame:
    """Explode each source to one row per ``page`` (range join bin) that its sampling range overlaps.

    Pages are repartitioned in batches (``book``) first, so a large source is exploded across many tasks.
    """
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first_page = f"first_ticket div {TICKETS_PER_PAGE}"
    last_page = f"(first_ticket + quota - 1) div {TICKETS_PER_PAGE}"
    return (
        sources.select("source_no", "first_ticket", "quota")
        .selectExpr(
            "*",
            f"explode(sequence({first_page}, {last_page}, {PAGES_PER_BOOK}L)) AS book",
        )
        .repartition(n_partitions, "book")
        .selectExpr(
            "* EXCEPT (book)",
            f"explode(sequence(book, least(book + {PAGES_PER_BOOK - 1}, {last_page}))) AS page",
        )
    )


def _with_prefix_sum(
    rows: DataFrame, value_column: str, group_keys: list[str], order: str, into: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_column`` per group. Scales to groups of any size."""
    with_running_sum = (
        Sequences.of(rows, group_keys, [order])
        .with_running_sum(F.col(value_column), into)
        .rows
    )
    return with_running_sum.withColumn(into, F.col(into) - F.col(value_column))


def _window_prefix_sum(value_column: str, group_keys: list[str], order: str) -> Column:
    """Return the exclusive prefix sum of ``value_column`` per group. Each group must fit in one task."""
    window = (
        Window.partitionBy(*group_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_column).over(window) - F.col(value_column)
