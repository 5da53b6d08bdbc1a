"""Compaction that bounds a table's directory count across many small writes without rewriting large directories."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from tallyhouse.functions.text import literal
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.table_files import (
    TableFiles,
    rebalance_by_partition,
    with_partition_columns,
)
from tallyhouse.sources.version_log import Version, filter_by_partitions, partition_of


def compact_partitions(
    files: TableFiles, version: Version, max_dirs: int
) -> Version | None:
    """Compact each fragmented partition's small directories. Return the draft version, or None if none qualify."""
    candidates = [
        path
        for partition in _find_fragmented_partitions(version.parts, max_dirs)
        for path in _select_compaction_candidates(
            files, filter_by_partitions(version.parts, [partition])
        )
    ]
    mask_partitions = _find_fragmented_partitions(version.masks, max_dirs)
    if not candidates and not mask_partitions:
        return None
    draft = version.successor("COMPACT", version.schema)
    if candidates:
        new_paths = files.write(
            rebalance_by_partition(
                files.live_rows(version, candidates), version.layout
            ),
            draft,
        )
        draft = replace(
            draft, parts=sorted({*version.parts, *new_paths} - set(candidates))
        )
    if mask_partitions:
        mask_dfs = {
            name: files.masked_keys(
                version, filter_by_partitions(version.masks, [name])
            )
            for name in mask_partitions
        }
        keys_df = union_all(
            with_partition_columns(df, dict.fromkeys(version.layout, literal(name)))
            for name, df in mask_dfs.items()
        )
        retained_masks = set(version.masks) - set(
            filter_by_partitions(version.masks, mask_partitions)
        )
        draft = replace(
            draft,
            masks=sorted(retained_masks.union(files.write_nested(keys_df, draft, []))),
        )
    return draft


def _find_fragmented_partitions(paths: Sequence[str], max_dirs: int) -> list[str]:
    return [
        partition
        for partition, count in Counter(map(partition_of, paths)).items()
        if count > max_dirs
    ]


def _select_compaction_candidates(files: TableFiles, paths: Sequence[str]) -> list[str]:
    """Select directories to compact, excluding the largest while it is at least as large as the rest combined.

    Each selected directory is thus merged into one at least twice its size, which limits write amplification.
    """
    by_size = sorted((files.size(path), path) for path in paths)
    while by_size and by_size[-1][0] >= sum(size for size, _ in by_size[:-1]):
        by_size.pop()
    return [path for _, path in by_size]
