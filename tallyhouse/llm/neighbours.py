"""Euclidean nearest-neighbour search: approximate with hash-prefix forests, or exact for measuring recall.

Vectors are sharded by a hash of their row, so duplicates and dense clusters do not cause skew. Each shard is indexed
and searched one bounded block of queries at a time, and the results are merged.

Shards are searched in growing batches, using each query's current k-th neighbour distance as its search radius. Later
shards therefore do less work and usually return nothing: candidates per query grow logarithmically with shard count.

Both tables have (vec_id, embedding); other columns are ignored. Rows are skipped if their id or vector is null, or the
vector is empty, zero, or has a null or non-finite component. Only vectors of the same dimension are compared. A query
never matches its own id. An id with several vectors counts once, at its smallest distance. Ties go to the smaller id.
The result is empty if there are no queries or candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from tallyhouse.errors import UsageError
from tallyhouse.llm.prefix_forest import (
    PrefixForest,
    select_nearest,
    euclidean_distances,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.files import escape_glob
from tallyhouse.runtime.scratch import Workspace
from tallyhouse.sources.schemas import create_empty_df

CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

# Size of the first shard batch. Each later batch multiplies the total number of shards searched by this factor.
SHARD_BATCH_GROWTH_FACTOR = 8

# Builds a search function from a shard's ids and vectors: (query id, query vector, count, radius=) -> (ids, distances).
IndexBuilder = Callable[
    [np.ndarray, np.ndarray], Callable[..., tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class ForestSearchConfig:
    """Search settings. Each true neighbour is found with probability at least ``recall``, for any data of any size.

    A task holds about ``shard_rows`` vectors with their directions, as many queries, and 12 bytes per vector per tree.
    """

    trees: int = 64
    recall: float = 0.95
    shard_rows: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.trees < 1 << 16
            or self.shard_rows < 1
            or not 0 < self.recall <= 1
        ):
            raise UsageError(
                "a search needs 1 to 65,535 trees, a shard size, and a recall above 0 and at most 1"
            )


def find_approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    search: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return ``count`` approximate neighbours per query: query_id, rank (from 1), vec_id and score (exact distance)."""

    def build_index(ids: np.ndarray, shard: np.ndarray) -> Callable:
        return partial(
            PrefixForest(ids, shard, search.trees, search.seed).nearest,
            recall=search.recall,
        )

    return _search(vectors, queries, count, search.shard_rows, build_index)


def find_exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    shard_rows: int = ForestSearchConfig.shard_rows,
) -> DataFrame:
    """Find exact nearest neighbours by brute force, with the same output schema as ``find_approximate_neighbours``."""

    def build_index(ids: np.ndarray, shard: np.ndarray) -> Callable:
        def find_nearest(
            query_id: int, query: np.ndarray, k: int, radius: float
        ) -> tuple[np.ndarray, np.ndarray]:
            return select_nearest(
                ids[ids != query_id],
                euclidean_distances(shard, query)[ids != query_id],
                k,
                radius,
            )

        return find_nearest

    return _search(vectors, queries, count, shard_rows, build_index)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none."""
    hits = approximate.selectExpr("query_id", "vec_id", "1 AS hit")
    return (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .selectExpr("nvl(avg(nvl(hit, 0)), 1d)")
        .first()[0]
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.select(
        F.col("vec_id").cast("bigint"), "embedding", F.size("embedding").alias("length")
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    shard_rows: int,
    build_index: IndexBuilder,
) -> DataFrame:
    """Search all shards in batches and merge the results into each query's top ``count`` neighbours.

    No job has more (shard, query block) pairs than there are shards, which bounds the replicated data on disk.
    """
    if count < 1:
        raise UsageError("ask for at least one neighbour")
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    num_shards = max(-(-vectors.count() // shard_rows), 1)
    sharded = vectors.selectExpr(
        "*", f"pmod(xxhash64(vec_id, embedding), {num_shards}) AS shard"
    )
    top_k = create_empty_df(spark, StructType.fromDDL(RESULT_SCHEMA))
    read_workspace = Workspace.until_exit(spark)
    write_workspace = Workspace.until_exit(spark)
    with Workspace(spark) as workspace:
        queries, query_count = workspace.store_counted(
            _filter_valid_vectors(queries).distinct(), "queries"
        )
        sharded = workspace.store(sharded.distinct(), "shards")
        blocks = range(max(-(-query_count // shard_rows), 1))
        queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), len(blocks)))
        for shard_batch in _iter_shard_batches(num_shards):
            output_dir, blocks_per_job = write_workspace.folder(
                "neighbours"
            ), num_shards // len(shard_batch)
            for start in blocks[::blocks_per_job]:
                job_blocks = blocks[start : start + blocks_per_job]
                prev_top_k = top_k.where(
                    F.pmod(F.xxhash64("query_id"), len(blocks)).between(
                        job_blocks[0], job_blocks[-1]
                    )
                )
                radii = prev_top_k.where(f"rank = {count}").selectExpr(
                    "query_id AS vec_id", "score AS radius"
                )
                cogrouped = _cogroup_shards_with_queries(
                    sharded,
                    shard_batch,
                    join_lookup(queries, radii, "vec_id", "left"),
                    job_blocks,
                )
                candidates = cogrouped.applyInArrow(
                    lambda shard, block: _search_shard(
                        shard, block, count, build_index
                    ),
                    CANDIDATE_SCHEMA,
                )
                _select_top_k(
                    candidates.unionByName(prev_top_k.drop("rank")), count
                ).write.mode("append").parquet(output_dir)
            top_k = spark.read.schema(RESULT_SCHEMA).parquet(escape_glob(output_dir))
            read_workspace.clear()
            read_workspace, write_workspace = write_workspace, read_workspace
    return top_k


def _iter_shard_batches(num_shards: int) -> Iterator[range]:
    start, stop = 0, SHARD_BATCH_GROWTH_FACTOR
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start = stop
        stop = stop * SHARD_BATCH_GROWTH_FACTOR


def _cogroup_shards_with_queries(
    vectors: DataFrame, shards: range, queries: DataFrame, blocks: range
) -> PandasCogroupedOps:
    """Cogroup every vector shard in ``shards`` with every query block in ``blocks``."""

    def replicate_and_group(
        df: DataFrame,
        key_col: str,
        key_range: range,
        other_col: str,
        other_range: range,
    ) -> GroupedData:
        other_ids = F.explode(
            F.sequence(F.lit(other_range[0]), F.lit(other_range[-1])).cast(
                "array<bigint>"
            )
        )
        df = df.where(F.col(key_col).between(key_range[0], key_range[-1])).withColumn(
            other_col, other_ids
        )
        return df.groupBy("length", "shard", "block")

    return replicate_and_group(vectors, "shard", shards, "block", blocks).cogroup(
        replicate_and_group(queries, "block", blocks, "shard", shards)
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, count: int, build_index: IndexBuilder
) -> pa.Table:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["embedding"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].to_numpy(), values.reshape(len(table), -1)

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(queries):
        find_nearest = build_index(*to_arrays(shard))
        for query_id, query, radius in zip(
            *to_arrays(queries), queries["radius"].fill_null(np.inf).to_numpy()
        ):
            ids, distances = find_nearest(query_id, query, count, radius=radius)
            results.append((np.full(len(ids), query_id), ids, distances))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    min_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return min_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count
    )
