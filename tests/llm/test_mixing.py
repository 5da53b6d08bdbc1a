"""Tests for source mixing: token targets, per-document allocations, and the output blocks and documents."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.errors import UsageError
from tallyhouse.llm import queries, recipes
from tallyhouse.llm.mixing import CorpusMixture, MixtureConfig, permute_index
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.llm.samples import query_corpus
from tests.support import simulate_large_tables, to_multiset, get_executed_plan, make_df

RECIPE = MixtureConfig(
    {"hot": 1, "rare": 3, "mid": 2, None: 1},
    budget=1.2,
    block_tokens=16,
    shard_blocks=20,
)
SOURCES = ["hot"] * 6 + ["mid"] * 4 + [None] * 2 + ["rare", "unwanted"]

# Each word encodes its document id and position.
ROWS = [
    (
        doc_id,
        "\n ".join(f"{doc_id}:{n}" for n in range(doc_id * 7 % 50)),
        SOURCES[doc_id % 14],
    )
    for doc_id in range(280)
]


def reference_targets(sizes, weights, budget):
    """Compute token targets, capping each source at two epochs and iteratively redistributing the excess."""
    targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


def assert_meets_targets(allocations, weights, budget):
    sizes, sampled_tokens = Counter(), Counter()
    for row in allocations:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = reference_targets(sizes, weights, budget)
    for row in allocations:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets.get(row.source, 0)
        )
        assert abs(sampled_tokens[row.source] - row.target) <= 0.5
        full_epochs = int(row.target // max(row.source_size, 1))
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size


@pytest.fixture(scope="module")
def mix(spark):
    return CorpusMixture(with_conflicting_columns(documents(spark, ROWS)), RECIPE)


def test_query_meets_target_for_every_source(spark, datasets):
    allocations = queries.source_mix(spark, datasets["sf0.001"]).collect()
    texts = query_corpus(datasets["sf0.001"], "SELECT doc_id, text FROM documents")
    assert to_multiset(row[:2] for row in allocations) == to_multiset(
        (doc_id, len(text.encode().split())) for doc_id, text in texts
    )
    assert_meets_targets(
        allocations,
        recipes.repeating_weights(sorted({row.source for row in allocations})),
        1.5,
    )


def test_mixture_depends_on_seed_but_not_partitioning(spark, mix):
    allocations = mix.account().collect()
    assert_meets_targets(allocations, RECIPE.weights, RECIPE.budget)
    assert to_multiset(
        CorpusMixture(documents(spark, ROWS[::-1]).repartition(7), RECIPE).account()
    ) == to_multiset(allocations)
    assert to_multiset(
        CorpusMixture(documents(spark, ROWS), replace(RECIPE, seed=1)).account()
    ) != to_multiset(allocations)


def test_task_retries_do_not_change_mixture(spark, mix):
    @F.udf("string")
    def fail_on_first_attempt(doc_id, text):
        if doc_id % 40 == 39 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return text

    docs = documents(spark, ROWS).withColumn(
        "text", fail_on_first_attempt("doc_id", "text")
    )
    assert to_multiset(CorpusMixture(docs, RECIPE).account()) == to_multiset(
        mix.account()
    )


def test_blocks_are_full_and_shards_match_source_proportions(mix):
    blocks = mix.blocks().collect()
    sampled_tokens = Counter({row.doc_id: row.taken for row in mix.account().collect()})
    assert (
        Counter(int(token.split(":")[0]) for block in blocks for token in block.tokens)
        == sampled_tokens
    )
    assert (
        max(
            Counter(
                block.source for block in blocks if len(block.tokens) != 16
            ).values()
        )
        <= 3
    )
    assert all(
        SOURCES[doc_id % 14] == block.source
        for block in blocks
        for doc_id in block.doc_ids
    )
    early_blocks = [block for block in blocks if block.shard < 15]
    assert to_multiset(
        (block.shard, block.slot) for block in early_blocks
    ) == to_multiset((s, n) for s in range(15) for n in range(20))
    total_counts, early_counts = (
        Counter(block.source for block in subset) for subset in (blocks, early_blocks)
    )
    assert all(
        early_counts[s] / len(early_blocks)
        == pytest.approx(total_counts[s] / len(blocks), abs=0.08)
        for s in total_counts
    )


def test_documents_match_block_tokens_and_preserve_untruncated_text(mix):
    rows = mix.documents().collect()
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    block_token_counts = Counter(
        token for block in mix.blocks().collect() for token in block.tokens
    )
    assert (
        Counter(word for row in rows for word in row.text.split()) == block_token_counts
    )
    assert all(
        row.text == texts[row.doc_id]
        for row in rows
        if row.text.split() == texts[row.doc_id].split()
    )
    assert {row["pass"] for row in rows} == {"clash"}


def test_mixes_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    two_epoch_mix = CorpusMixture(docs, MixtureConfig({None: 1}, budget=5))
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        two_epoch_mix.account().select("doc_id", "size", "taken")
    ) == to_multiset((doc_id, size, 2 * size) for doc_id, size in sizes)
    assert to_multiset(two_epoch_mix.documents()) == to_multiset(
        row for row in docs.collect() * 2 if (row.text or "").strip()
    )


def test_token_ids_can_be_mixed(spark):
    rows = [(1, "a", [1, 2, 3]), (2, "a", None), (3, "b", [9])]
    docs = make_df(spark, "doc_id int, source string, ids array<int>", rows)
    blocks = CorpusMixture(
        docs, MixtureConfig({"a": 3, "b": 1}, block_tokens=2), F.col("ids")
    ).blocks()
    assert sorted(block.tokens for block in blocks.collect()) == [[1, 2], [3], [9]]


def test_permute_index_is_a_permutation_for_any_size(spark):
    df = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0L, id - 1)) AS index"
    )
    permuted_df = df.withColumn(
        "image", permute_index(F.col("index"), F.col("size"), F.lit(5))
    )
    assert (
        to_multiset(permuted_df.select("size", "image")) == to_multiset(df)
        and permuted_df.where("image = index").count() < 140
    )


def test_handles_empty_table_and_rejects_too_many_sources(spark, monkeypatch):
    empty_mix = CorpusMixture(documents(spark, []), RECIPE)
    assert empty_mix.account().collect() == empty_mix.blocks().collect() == []
    monkeypatch.setattr("tallyhouse.llm.mixing.MAX_SOURCES", 3)
    with pytest.raises(UsageError):
        CorpusMixture(documents(spark, ROWS), RECIPE)


def test_skewed_duplicate_rows_are_spread_across_partitions(own_session):
    ids_df = (
        simulate_large_tables(own_session)
        .range(12_000, numPartitions=12)
        .selectExpr("IF(id % 3 = 0, 0, id) AS doc_id")
    )
    docs = ids_df.selectExpr("doc_id", "'web' AS source", "'text ' || doc_id AS text")
    mixed = CorpusMixture(docs, MixtureConfig({"web": 1})).documents()
    assert "skew=true" in get_executed_plan(mixed) and to_multiset(
        mixed
    ) == to_multiset(docs)
    assert (
        max(
            Counter(
                row[0] for row in mixed.select(F.spark_partition_id(), "*").collect()
            ).values()
        )
        < 3000
    )
