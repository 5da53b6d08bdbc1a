"""Versioned tables: schema enforcement, upserts, time travel and retention."""

import shutil
from pathlib import Path
from random import Random
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.errors import (
    SchemaMismatchError,
    VersionUnavailableError,
    WriteConflictError,
)
from tallyhouse.plans.customer_table import CustomerTable
from tallyhouse.plans.table_care import try_appends, get_write_history
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.versioned import VersionedTable
from tests.support import to_multiset, make_df

SCHEMA = "id int, city string"


@pytest.fixture
def cities(spark):
    return lambda *rows: make_df(spark, SCHEMA, rows).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, cities):
    versioned_table = VersionedTable(spark, tmp_path / "the table")
    versioned_table.create(cities((1, "Oslo"), (2, None)))
    return versioned_table


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


@pytest.mark.parametrize(
    ("columns", "at_fault"),
    [(["*", "1 AS extra"], "extra"), (["bigint(id) id", "city"], "id")],
)
def test_append_with_schema_mismatch_leaves_table_unchanged(
    table, cities, columns, at_fault
):
    initial_files = list_data_files(table)
    with pytest.raises(SchemaMismatchError) as exc_info:
        table.append(cities((3, "Lima")).selectExpr(*columns))
    assert exc_info.value.column == at_fault
    assert table.latest.number == 0 and list_data_files(table) == initial_files


def test_try_appends_reports_table_state_after_each_attempt(table, cities):
    batches = {
        "wide": cities((3, "Lima")).selectExpr("*", "1 AS extra"),
        "fitting": cities((3, "Lima")),
    }
    expected = [
        (1, "wide", False, "extra", 1, 2, 0),
        (2, "fitting", True, None, 1, 3, 1),
    ]
    assert to_multiset(try_appends(table, batches)) == to_multiset(expected)


def test_schema_evolution_is_opt_in_per_write(table, cities):
    table.append(
        cities((3, "Lima")).selectExpr("7 AS extra", "*"), allow_new_columns=True
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, "Oslo", None), (2, None, None), (3, "Lima", 7)]
    )
    assert table.read(0).columns == ["id", "city"]
    with pytest.raises(SchemaMismatchError, match="another"):
        table.append(cities((4, "Rome")).selectExpr("*", "1 AS another"))


def test_merge_upserts_and_is_idempotent(table, cities):
    for _ in range(2):
        table.merge(cities((1, None), (3, "Lima")), "id")
    assert to_multiset(table.read()) == to_multiset([(1, None), (2, None), (3, "Lima")])
    assert to_multiset(table.read(0)) == to_multiset([(1, "Oslo"), (2, None)])
    assert table.read(1).inputFiles() == table.read(2).inputFiles()
    expected = [
        (0, "WRITE", 2, 2, 0, 2, 0),
        (1, "MERGE", 3, 2, 1, 1, 1),
        (2, "MERGE", 3, 2, 2, 0, 0),
    ]
    assert to_multiset(get_write_history(table)) == to_multiset(expected)


def make_range_df(spark, ids, city, num_partitions=1):
    return spark.range(ids.start, ids.stop, ids.step, num_partitions).selectExpr(
        "id", f"'{city}' AS city"
    )


def test_sparse_merge_writes_only_changes_and_metadata_size_is_independent_of_file_count(
    spark, tmp_path
):
    metadata_sizes = set()
    for num_files in (2, 60):
        table = VersionedTable(spark, tmp_path / str(num_files))
        table.create(make_range_df(spark, range(6000), "old", num_files))
        initial_files = list_data_files(table)
        table.merge(make_range_df(spark, range(0, 6100, 50), "new"), "id")

        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in list_data_files(table) - initial_files
            )
            == 122 + 120
        )
        expected = {
            **dict.fromkeys(range(6000), "old"),
            **dict.fromkeys(range(0, 6100, 50), "new"),
        }
        assert to_multiset(table.read()) == to_multiset(expected.items())
        metadata_sizes.add(max(Path(table.path).glob("versions/*.json")).stat().st_size)
    assert max(metadata_sizes) - min(metadata_sizes) < 10


def test_superseded_rows_are_compacted_when_their_ratio_reaches_threshold(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path)
    table.create(make_range_df(spark, range(100), "old"))
    assert [
        bool(table.merge(make_range_df(spark, range(10), city), "id").masks)
        for city in "abc"
    ] == [True, False, True]
    assert to_multiset(table.read()) == to_multiset(
        (n, "c" if n < 10 else "old") for n in range(100)
    )


@pytest.mark.parametrize("partition_by", [None, "id % 2"])
def test_incremental_compaction_bounds_directory_count_and_skips_large_directories(
    spark, tmp_path, partition_by
):
    table = VersionedTable(spark, tmp_path)
    expected = dict.fromkeys(range(50_000), "old")
    base_parts = table.create(
        make_range_df(spark, range(50_000), "old"), partition_by
    ).parts
    for step in range(5):
        table.merge(make_range_df(spark, range(2 * step, 2 * step + 4), step), "id")
        expected |= dict.fromkeys(range(2 * step, 2 * step + 4), str(step))
        table.tidy(max_folders=2)
        assert max(len(table.latest.parts), len(table.latest.masks)) <= 3 * len(
            base_parts
        )
    assert set(base_parts) <= set(table.latest.parts) and to_multiset(
        table.read()
    ) == to_multiset(expected.items())


def test_merge_on_different_key_and_later_append_see_only_live_rows(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    df = spark.range(100).selectExpr("id", "string(id) AS city")
    table.create(df)
    table.merge(make_range_df(spark, range(1), "moved"), "id")
    table.merge(make_range_df(spark, range(500, 501), "1"), "city")
    table.append(make_range_df(spark, range(600, 601), "1"))
    assert to_multiset(table.read()) == to_multiset(
        [(0, "moved"), (500, "1"), (600, "1"), *df.collect()[2:]]
    )


def test_change_feed_syncs_replica_across_rollback_until_expired(
    spark, datasets, tmp_path
):
    table = CustomerTable(spark, tmp_path)
    table.seed(read_table(spark, datasets["tangled"], "shop_customers"))
    table.apply_batches(read_table(spark, datasets["tangled"], "customer_changes"))
    table.restore(0)
    table.compact()
    table.apply_changes(
        read_table(spark, datasets["tangled"], "customer_changes").where(
            "change_id < 9"
        )
    )

    replica = {row[0]: tuple(row) for row in table.read(0).collect()}
    changes = table.change_feed().collect()
    for version in range(1, table.latest.number + 1):
        replica |= {
            row[2]: None if row.change_type == "delete" else row[2:]
            for row in changes
            if row.version == version
        }
        assert to_multiset(filter(None, replica.values())) == to_multiset(
            table.read(version)
        )
    assert {row.change_type for row in changes} == {"insert", "update", "delete"}

    table.expire(keep=1)
    assert to_multiset(table.change_feed(since=5)) == to_multiset(
        row for row in changes if row.version == 6
    )
    with pytest.raises(VersionUnavailableError, match="expired"):
        table.change_feed()


@pytest.mark.parametrize("rows", [[(1, "Lima"), (1, "Rome")], [(None, "Lima")]])
def test_merge_rejects_duplicate_or_null_keys(table, cities, rows):
    with pytest.raises(WriteConflictError):
        table.merge(cities(*rows), "id")
    assert table.latest.number == 0


def test_merge_rejects_source_with_missing_column(table, cities):
    with pytest.raises(SchemaMismatchError, match="city is missing"):
        table.merge(cities((1, "Lima")).select("id"), "id")


def test_random_merges_move_rows_between_partitions_with_special_characters(
    spark, tmp_path
):
    rng, schema, expected = Random(5), "id int, at int, place string", {}
    table = VersionedTable(spark, tmp_path)
    table.create(make_df(spark, schema, []), partition_by="place")
    timestamps = iter(rng.sample(range(200), 200))
    partition_values = ["a b", "5%", "x/y=*", "{é}", None]
    for _ in range(4):
        rows = [
            (rng.randrange(30), next(timestamps), rng.choice(partition_values))
            for _ in range(25)
        ]
        version = table.merge(make_df(spark, schema, rows), "id", newer_by=["at"])
        expected = {
            row[0]: row
            for row in sorted([*expected.values(), *rows], key=lambda row: row[1])
        }
        assert to_multiset(table.read()) == to_multiset(
            expected.values()
        ) and version.row_count == len(expected)
    assert to_multiset(table.read(partitions=["5%", ""])) == to_multiset(
        row for row in expected.values() if row[2] in ("5%", None)
    )


def test_read_appended_returns_new_rows_unless_earlier_rows_were_replaced(
    spark, tmp_path, cities
):
    table = VersionedTable(spark, tmp_path)
    table.append(cities((1, "Oslo")), partition_by="city")
    table.append(cities((2, "Lima"), (3, "Rome")))
    table.append(cities((4, "Lima")), replace_partitions=["Lima"])
    table.compact()
    assert to_multiset(table.read_appended(since=0)) == to_multiset(
        [(3, "Rome"), (4, "Lima")]
    )
    assert (
        table.read_appended(since=1) is None and table.read_appended(since=2).isEmpty()
    )
    table.expire(keep=1)
    assert table.read_appended(since=0) is None


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            spark.range(9, numPartitions=3).selectExpr(
                "IF(id < 8, id, raise_error('broken')) AS id"
            )
        )
    assert to_multiset(VersionedTable(spark, table.path).read()) == to_multiset(
        [(1, "Oslo"), (2, None)]
    )


def test_commit_is_rejected_after_concurrent_write(spark, table, cities):
    staged = table.stage_append(cities((3, "Lima")))
    VersionedTable(spark, table.path).append(cities((4, "Rome")))
    with pytest.raises(WriteConflictError):
        table.commit(staged)
    assert to_multiset(table.read().select("id")) == to_multiset([(1,), (2,), (4,)])


def test_reading_missing_version_or_creating_existing_table_raises(
    spark, table, cities, tmp_path
):
    with pytest.raises(VersionUnavailableError):
        table.read(1)
    with pytest.raises(VersionUnavailableError):
        VersionedTable(spark, tmp_path / "nothing").read()
    with pytest.raises(WriteConflictError):
        table.create(cities())


def test_restore_and_compact_add_versions_without_data_loss(spark, table, cities):
    table.append(cities((3, "Lima")))
    table.overwrite(spark.range(1))
    table.restore(1)
    table.compact()
    assert (
        to_multiset(table.read()) == to_multiset(table.read(1))
        and len(table.read().inputFiles()) == 1
    )
    assert table.latest.number == 4 and table.read(2).collect() == [(0,)]


def test_clustered_compaction_writes_files_with_disjoint_key_ranges(
    own_session, tmp_path
):
    own_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = VersionedTable(own_session, tmp_path)
    table.create(make_range_df(own_session, range(1000), "old").repartition(5))
    table.merge(make_range_df(own_session, range(990, 1010), "new"), "id")
    assert not table.compact(cluster_by="id").masks
    keys_per_file = sorted(
        sorted(pq.read_table(file)["id"].to_pylist())
        for file in table.read().inputFiles()
    )
    assert len(keys_per_file) == 4 and [
        key for keys in keys_per_file for key in keys
    ] == list(range(1010))


def test_expire_after_merges_deletes_superseded_files(spark, datasets, tmp_path):
    table = CustomerTable(spark, tmp_path)
    table.seed(read_table(spark, datasets["sf0.01"], "shop_customers"))
    initial_files = list_data_files(table)
    table.apply_batches(read_table(spark, datasets["sf0.01"], "customer_changes"))
    assert table.expire(keep=2) == [] and not initial_files & list_data_files(table)
    assert all(
        table.read(version).count() == table.log.get(version).row_count
        for version in (2, 3)
    )


def test_expire_deletes_only_directories_unreferenced_by_retained_versions(
    spark, table, cities
):
    table.overwrite(cities((1, "Rome")))
    table.append(cities((3, "Lima")))
    referenced_files = {
        Path(unquote(file).removeprefix("file:")) for file in table.read().inputFiles()
    }
    assert referenced_files < list_data_files(table)
    for _ in range(2):
        assert VersionedTable(spark, table.path).expire(keep=1) == []
        assert list_data_files(table) == referenced_files
    assert (
        to_multiset(table.read()) == to_multiset([(1, "Rome"), (3, "Lima")])
        and table.history().count() == 3
    )
    with pytest.raises(VersionUnavailableError, match="expired"):
        table.read(1)


def test_expire_reports_unreferenced_directories_from_previous_runs_until_deleted(
    spark, table, cities, tmp_path
):
    copied_table = VersionedTable(
        spark, shutil.copytree(table.path, tmp_path / "inherited")
    )
    copied_table.overwrite(cities((1, "Rome")))
    (unreferenced_dir,) = copied_table.expire(keep=1)
    assert copied_table.expire(keep=1) == [unreferenced_dir]
    shutil.rmtree(unreferenced_dir.removeprefix("file:"))
    assert copied_table.expire(keep=1) == [] and copied_table.read().collect() == [
        (1, "Rome")
    ]


def test_expire_preserves_external_data(spark, tmp_path, cities):
    cities((1, "Oslo")).write.parquet(str(tmp_path / "theirs"))
    table = VersionedTable(spark, tmp_path / "table")
    table.adopt(str(tmp_path / "theirs"), cities().schema)
    table.merge(cities((1, "Rome")), "id")
    assert table.expire(keep=1) == [] and table.read().collect() == [(1, "Rome")]
    assert spark.read.parquet(str(tmp_path / "theirs")).collect() == [(1, "Oslo")]
