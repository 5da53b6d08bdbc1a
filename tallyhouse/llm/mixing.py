"""Mix sources to target weights in fixed-size token blocks.

1. Concatenate each source's documents in a seeded order and split them into blocks.
2. For each output shard, sample the number of slots per source from a multinomial distribution.
3. Map each source's n-th slot overall to a block with a pseudorandom permutation that changes on every pass.
4. Join slots to blocks by index.

These steps use only ids and sizes. Texts are joined once, at the end, and only when requested.
Sources of any size are distributed across tasks, and the result is independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import UsageError
from tallyhouse.functions.text import quoted
from tallyhouse.llm.columns import WORD_PATTERN, let, extract_matches
from tallyhouse.llm.shard_draws import sample_slots
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.runtime.scratch import materialise

MAX_SOURCES = 100_000
SHUFFLE_ROUNDS = 24

# Duplicates of a row are joined to their text in one task. Above this limit, a second shuffle lets Spark split them.
MAX_REPEATS_PER_TASK = 1000

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture of ``budget`` times the corpus token count, with up to ``max_passes`` passes per source.
    ``weights`` may be a function of the sources (in code point order, null last). Unlisted sources have weight 0.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    budget: float = 1.0
    max_passes: int = 2
    block_tokens: int = 1024
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_passes, self.block_tokens, self.shard_blocks) < 1
        ):
            raise UsageError(
                "the budget must not be negative, and passes, blocks and shards must not be empty"
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return each source's target token count. Any excess over a source's cap is redistributed by weight."""
        raw_weights = (
            self.weights(list(sizes)) if callable(self.weights) else self.weights
        )
        weights = {
            source: raw_weights[source]
            for source in sizes
            if raw_weights.get(source, 0) > 0
        }
        tokens_left = self.budget * sum(sizes.values())
        weight_left = sum(weights.values())
        targets = dict.fromkeys(sizes, 0.0)
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            allocation = (
                tokens_left * weights[source] / max(weight_left, weights[source])
            )
            targets[source] = float(min(allocation, self.max_passes * sizes[source]))
            tokens_left = tokens_left - targets[source]
            weight_left = weight_left - weights[source]
        return targets


class CorpusMixture:
    """Weighted mixture of a table with doc_id, source and ``tokens`` (any array column; default: words of ``text``).

    Null sources and ids are treated as ordinary values. Null or empty texts have no tokens and are never sampled. Long
    documents span multiple blocks, and duplicate rows count as separate documents. Other columns may have any name.
    Empty input gives empty results. The source list is broadcast, so more than ``MAX_SOURCES`` sources are rejected.
    """

    def __init__(
        self, docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
    ) -> None:
        self._docs = docs
        self._recipe = config
        self._own_tokens = tokens
        size = F.greatest(F.size(self._tokens()), F.lit(0)).cast("bigint").alias("size")
        doc_sizes = docs.select(
            self._row_key(),
            "source",
            size,
            F.monotonically_increasing_id().alias("row_id"),
        )
        self._measured = doc_sizes = materialise(doc_sizes, "mix-sizes")
        sources = _compute_source_quotas(doc_sizes, config)
        self._sources = F.broadcast(docs.sparkSession.createDataFrame(sources))
        self._draws = sample_slots(
            docs.sparkSession,
            sources["quota"].to_numpy(),
            config.shard_blocks,
            config.seed,
        )
        indexed = join_lookup(
            doc_sizes,
            self._sources.select("source", "source_no"),
            "source",
            match_nulls=True,
        )
        indexed = indexed.drop("source").withColumn(
            "lot", F.xxhash64("key.doc_id", F.lit(config.seed))
        )
        ordered = OrderedGroups.of(indexed, ["source_no"], ["lot", "key", "row_id"])
        self._packed = ordered.with_running_sum("stop", "size").rows

    def slots(self) -> DataFrame:
        """Return each slot's assigned block and token count as (shard, source_no, pass, block, length).

        Only a source's last block and last slot may be partial, so each source meets its target to the nearest token.
        """
        block_size = self._recipe.block_tokens
        slots = self._draws.join(self._sources, "source_no")
        slots = slots.selectExpr(
            "*", "draw div blocks AS pass", "draw % blocks AS index"
        )
        index = F.col("index")
        full_blocks = F.expr(f"source_size div {block_size}")
        key = F.xxhash64("source", "pass", F.lit(self._recipe.seed))
        block = F.when(
            index < full_blocks, permute_index(index, full_blocks, key)
        ).otherwise(index)
        length = F.expr(
            f"least({block_size}, least(source_size, wanted - pass * source_size) - index * {block_size})"
        )
        return slots.select(
            "shard", "source_no", "pass", block.alias("block"), length.alias("length")
        )

    def account(self) -> DataFrame:
        """Return each input row's doc_id, size, source_size, source target, tokens taken in all passes, and source."""
        usage = self._takes("left").groupBy("row_id", "key.doc_id", "source_no", "size")
        usage = usage.agg(F.expr("nvl(sum(count), 0) AS taken")).join(
            self._sources, "source_no"
        )
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: shard, slot (zero-based, with sources interleaved), source, doc_ids and tokens."""
        spans = self._with_rows(["row_id"], F.struct(self._tokens().alias("tokens")))
        slice_expr = "transform(takes, t -> struct(t AS take, slice(row.tokens, t.first + 1, t.count) AS tokens))"
        segments = spans.selectExpr(
            "key.doc_id", "key.source", f"inline({slice_expr})"
        ).select("*", "take.*")
        parts = F.sort_array(
            F.collect_list(F.struct("place", "doc_id", "tokens"))
        ).alias("parts")
        blocks = segments.groupBy("shard", "source", "pass", "block").agg(parts)
        sort_keys = (
            F.xxhash64("source", "pass", "block", F.lit(self._recipe.seed)),
            "source",
            "pass",
            "block",
        )
        slot = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1
        return blocks.withColumn("slot", slot).selectExpr(
            "shard",
            "slot",
            "source",
            "parts.doc_id AS doc_ids",
            "flatten(parts.tokens) AS tokens",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per pass that samples it, with ``text`` reduced to the sampled words."""
        if self._own_tokens is not None:
            raise UsageError("only a mix of words can be given back as documents")

        def concat_sampled_words(words: Column) -> Column:
            parts = F.transform(
                "takes", lambda span: F.slice(words, span["first"] + 1, span["count"])
            )
            return F.btrim(F.array_join(F.flatten(parts), ""), F.lit(" \t\n\v\f\r"))

        spans = self._with_rows(
            ["row_id", "pass"], F.struct(*map(quoted, self._docs.columns))
        )
        excerpt = let(
            extract_matches("row.text", WORD_PATTERN + r"[\x20\x09-\x0D]*"),
            concat_sampled_words,
        )
        text = F.when(F.col("is_whole"), F.col("row.text")).otherwise(excerpt)
        return spans.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def _tokens(self) -> Column:
        return extract_matches("text") if self._own_tokens is None else self._own_tokens

    def _row_key(self) -> Column:
        """Build a join key that is equal only for interchangeable rows."""
        values = (
            F.coalesce(F.col(quoted(name)).cast("string"), F.lit("\0"))
            for name in self._docs.columns
        )
        return F.struct("doc_id", "source", F.xxhash64(*values).alias("content")).alias(
            "key"
        )

    def _takes(self, how: str) -> DataFrame:
        """Return a span per document and slot: ``count`` tokens from offset ``first``, at block offset ``place``."""
        block_size = self._recipe.block_tokens
        blocks_expr = f"IF(size > 0, sequence((stop - size) div {block_size}, (stop - 1) div {block_size}), array(-1 - row_id))"
        segments = self._packed.selectExpr(
            "*", "stop - size AS start", f"explode({blocks_expr}) AS block"
        )
        segments = segments.selectExpr(
            "*", f"greatest(start - block * {block_size}, 0) AS place"
        )
        return segments.join(self.slots(), ["source_no", "block"], how).selectExpr(
            "*",
            f"int(block * {block_size} + place - start) AS first",
            f"int(greatest(least(stop - block * {block_size}, nvl(length, 0)) - place, 0)) AS count",
        )

    def _with_rows(self, group_cols: Sequence[str], row: Column) -> DataFrame:
        """Collect each group's spans into an array in text order and join it to the document's ``row``."""
        spans = (
            self._takes("inner").where("count > 0").groupBy(*group_cols, "key", "size")
        )
        spans = spans.agg(
            F.expr(
                "sort_array(collect_list(struct(first, count, shard, pass, block, place))) AS takes"
            ),
            F.expr("sum(count) = size AS is_whole"),
        )
        rows = self._docs.select(self._row_key(), row.alias("row")).dropDuplicates(
            ["key"]
        )
        hot_keys = (
            self._measured.groupBy("key.content")
            .count()
            .where(F.col("count") > MAX_REPEATS_PER_TASK)
        )
        return (
            spans.join(rows, "key")
            if hot_keys.isEmpty()
            else join_lookup(spans, rows, "key")
        )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed, table-free permutation of [0, size) using swap-or-not (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(current: Column, round_key: Column) -> Column:
        partner = F.pmod(F.pmod(round_key, size) - current, size)
        return F.when(
            F.xxhash64(round_key, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    round_keys = let(
        key,
        lambda seed: F.transform(
            F.lit(list(range(SHUFFLE_ROUNDS))), lambda n: F.xxhash64(seed, n)
        ),
    )
    return F.aggregate(round_keys, index.cast("bigint"), swap_or_not)


def _compute_source_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> pa.Table:
    """Compute each source's token and block counts, and its target, also in whole tokens (wanted) and slots (quota)."""
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise UsageError(f"a mix can weigh at most {MAX_SOURCES} sources")
    source_sizes = dict(totals)
    sizes = np.array([*source_sizes.values()], np.int64)
    targets = np.array([*config.targets(source_sizes).values()])
    target_tokens = np.rint(targets).astype(np.int64)
    block_counts = -(-sizes // config.block_tokens)
    full_passes, remainder = np.divmod(target_tokens, np.maximum(sizes, 1))
    return pa.table(
        {
            "source": pa.array(source_sizes, pa.string()),
            "source_no": np.arange(len(sizes), dtype=np.int32),
            "source_size": sizes,
            "blocks": block_counts,
            "target": targets,
            "wanted": target_tokens,
            "quota": full_passes * block_counts - (-remainder // config.block_tokens),
        }
    )
