"""Find connected members within groups of any size, without materialising all pairs.

A group that fits in one block is processed in a single task. Larger groups are split into blocks, with a few pivots
replicated to each. Members that reach the same pivot are already connected, so a group of duplicates needs little
further work. Only the unmatched members are then compared against every block; if there are many, the caller may
supply finer-grained groups instead. Neither approach misses an edge that would connect two components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.runtime.scratch import Workspace
from tallyhouse.runtime.session import get_shuffle_partitions

NUM_PIVOTS = 4
ROWS_PER_BATCH = 50_000

# Unmatched members are hashed into block-sized buckets, and the whole group is replicated for each bucket. Above
# this many buckets, regrouping is cheaper.
MAX_UNMATCHED_BUCKETS = 4

# A linker takes a cell's payloads and builds a predicate that returns a mask of the candidates linked to member i.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[Sequence[bytes]], LinkPredicate]


def spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    linker: LinkPredicateFactory,
    block_weight: int,
    work: Workspace,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (id, root) edges with the same connected components as an all-pairs comparison within each group.

    ``members`` has columns (grp, id, weight) and ``payloads`` has (id, payload). A task holds the payloads of at most
    two blocks, each weighing about ``block_weight``. ``regroup`` builds a new ``members`` DataFrame from a subset of
    ids, in which any ids that must be linked still share a group. The result is valid for the lifetime of ``work``.
    """
    pivots_sql = ", ".join(
        f"min_by(id, xxhash64(id, {seed}))" for seed in range(NUM_PIVOTS)
    )
    group_sizes_df = members.groupBy("grp").agg(
        F.expr("count(*) AS size"), F.expr("sum(weight) AS total")
    )
    block_counts_df = group_sizes_df.where("size > 1").selectExpr(
        "grp", f"least(size, ceil(total / {block_weight})) AS blocks"
    )
    blocked_df = join_lookup(members, block_counts_df, "grp").selectExpr(
        "*", "pmod(xxhash64(id), blocks) AS block"
    )
    blocked_df, num_large_group_rows = work.store_counted(
        blocked_df, "members", "blocks > 1"
    )
    assignments_df = blocked_df.selectExpr(
        "grp", "block AS cell", "id", "false AS leads"
    )
    if not num_large_group_rows:
        return _find_component_roots(assignments_df, payloads, linker).select(
            "id", "root"
        )

    large_groups_df = blocked_df.where("blocks > 1")
    pivots_df = large_groups_df.groupBy("grp", "blocks").agg(
        F.expr(f"array_distinct(array({pivots_sql})) AS ids")
    )
    pivot_assignments_df = pivots_df.selectExpr(
        "grp", "explode(sequence(0L, blocks - 1)) AS cell", "ids"
    ).selectExpr("grp", "cell", "explode(ids) AS id", "true AS leads")
    roots_df = work.store(
        _find_component_roots(
            assignments_df.unionByName(pivot_assignments_df), payloads, linker
        ),
        "roots",
    )
    unmatched_df = work.store(
        _find_unmatched_members(large_groups_df, roots_df), "strays"
    )
    bucket_counts_df = unmatched_df.groupBy("grp").agg(
        F.expr(f"least(count(*), ceil(sum(weight) / {block_weight})) AS parties")
    )
    bucket_counts_df, num_oversized_groups = work.store_counted(
        bucket_counts_df, "parties", f"parties > {MAX_UNMATCHED_BUCKETS}"
    )
    edge_dfs = [roots_df]
    if regroup and num_oversized_groups:
        ids_df = (
            join_lookup(
                large_groups_df,
                bucket_counts_df.where(f"parties > {MAX_UNMATCHED_BUCKETS}"),
                "grp",
                "left_semi",
            )
            .select("id")
            .distinct()
        )
        edge_dfs.append(
            spanning_links(regroup(ids_df), payloads, linker, block_weight, work)
        )
        bucket_counts_df = bucket_counts_df.where(f"parties <= {MAX_UNMATCHED_BUCKETS}")
    edge_dfs.append(
        _find_component_roots(
            _assign_comparison_cells(large_groups_df, unmatched_df, bucket_counts_df),
            payloads,
            linker,
        )
    )
    return union_all(df.select("id", "root") for df in edge_dfs)


def _find_unmatched_members(
    large_groups_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Return the members of large groups that were not assigned their group's most common root."""
    root_counts_df = roots_df.groupBy("grp", "root").count()
    top_roots_df = root_counts_df.groupBy("grp").agg(
        F.expr("max(struct(count, root)).root AS main")
    )
    matched_df = join_lookup(roots_df, top_roots_df, "grp").where("root = main")
    return large_groups_df.join(matched_df, ["grp", "id"], "left_anti")


def _assign_comparison_cells(
    large_groups_df: DataFrame, unmatched_df: DataFrame, bucket_counts_df: DataFrame
) -> DataFrame:
    """Assign members to comparison cells, one cell per (block, unmatched bucket) pair in each group."""
    block_rows_df = join_lookup(large_groups_df, bucket_counts_df, "grp").withColumn(
        "party", F.expr("explode(sequence(0L, parties - 1))")
    )
    bucket_rows_df = join_lookup(unmatched_df, bucket_counts_df, "grp").withColumn(
        "party", F.expr("pmod(xxhash64(id), parties)")
    )
    bucket_rows_df = bucket_rows_df.withColumn(
        "block", F.expr("explode(sequence(0L, blocks - 1))")
    )
    return block_rows_df.unionByName(bucket_rows_df).selectExpr(
        "grp", "party * blocks + block AS cell", "id", "false AS leads"
    )


def _find_component_roots(
    assignments_df: DataFrame, payloads: DataFrame, linker: LinkPredicateFactory
) -> DataFrame:
    """Return (grp, id, root) per cell member, where root is the first member of its component. Pivots sort first."""

    def iter_cell_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (group_id, _), cell_rows in groupby(rows, key=lambda row: row[:2]):
            ids, cell_payloads = zip(*dict.fromkeys(row[2:] for row in cell_rows))
            for member_id, root_index in zip(
                ids, label_components(len(ids), linker(cell_payloads))
            ):
                yield group_id, member_id, ids[root_index]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_cell_roots(batches), ROWS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)],
                ["grp", "id", "root"],
            )

    cells_df = join_lookup(assignments_df, payloads, "id").repartition(
        get_shuffle_partitions(assignments_df.sparkSession), "grp", "cell"
    )
    sorted_df = cells_df.sortWithinPartitions(
        "grp", "cell", F.desc("leads"), "id"
    ).select("grp", "cell", "id", "payload")
    return sorted_df.mapInArrow(process_partition, "grp bigint, id bigint, root bigint")


def label_components(num_members: int, link_predicate: LinkPredicate) -> np.ndarray:
    """Label each member with the lowest index in its connected component. Only unvisited candidates are tested."""
    roots = np.arange(num_members)
    unvisited = np.arange(num_members)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_linked = link_predicate(frontier.pop(), unvisited)
            roots[unvisited[is_linked]] = root
            frontier.extend(unvisited[is_linked])
            unvisited = unvisited[~is_linked]
    return roots
