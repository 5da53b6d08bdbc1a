"""Tests for source readers and sink round trips."""

import csv
import gzip
import io
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tallyhouse.entities import ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS, to_ddl
from tallyhouse.errors import UsageError, VerificationError
from tallyhouse.sources.csv import parse_lines, read_csv, read_extract, write_csv
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.feeds import CsvFeed, LandingFeed, read_rows
from tallyhouse.sources.sinks import publish_json, publish_parquet
from tests.support import to_multiset, make_df


def test_malformed_line_keeps_parseable_fields(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    (tmp_path / "items.csv").write_text(
        'any,header\n1,2,3,two,"4.005",""\n\n#2,9\n3,2,3,1,1,1,surplus\n'
    )
    assert read_csv(spark, str(tmp_path), ORDER_ITEMS.raw_types).collect() == [
        (1, 2, 3, None, Decimal("4.01"), None),
        (None, 9, None, None, None, None),
        (3, 2, 3, 1, 1, 1),
    ]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_csv_and_landing_feeds_return_same_rows(spark, datasets, tmp_path, entity):
    lines_df = read_table(spark, datasets["tangled"], "landing_lines")
    data_lines = (
        lines_df.where(f"source_file = '{entity.file_name}' AND line_no > 1")
        .select("line_text")
        .collect()
    )
    (tmp_path / entity.file_name).write_text(
        "\n".join(["header", *(row.line_text for row in data_lines)]), "utf-8"
    )
    csv_df, landing_df = (
        feed.read(entity)
        for feed in (CsvFeed(spark, str(tmp_path)), LandingFeed(lines_df))
    )
    assert to_multiset(csv_df.select(entity.columns)) == to_multiset(
        landing_df.select(entity.columns)
    )


def test_batch_allows_multiple_or_no_files_per_entity(spark, tmp_path):
    for dir_name in ("may [1]", "june", "notes"):
        (tmp_path / dir_name).mkdir()
    (tmp_path / "may [1]/orders north+east.csv").write_text("header\n1\n")
    (tmp_path / "may [1]/orders.csv.gz").write_bytes(gzip.compress(b"header\n2\n"))
    (tmp_path / "june/order_items.csv").write_text("header\n3\n")
    feed = CsvFeed(spark, str(tmp_path))

    assert feed.batches() == ["june", "may [1]"]
    assert to_multiset(
        feed.read(ORDERS).select("order_id", "source_file", "batch_id")
    ) == to_multiset(
        [(1, "orders north+east.csv", "may [1]"), (2, "orders.csv.gz", "may [1]")]
    )
    assert feed.read(PRODUCTS, "june").isEmpty()
    with pytest.raises(FileNotFoundError):
        feed.read(ORDERS, "july")


def test_lines_are_numbered_per_file_across_input_splits(own_session, tmp_path):
    own_session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    own_session.conf.set("spark.sql.files.openCostInBytes", 1)
    line_counts = {"orders.csv": 900, "orders_north.csv": 3, "products.csv": 1}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{n}\n" if n % 7 else "\n" for n in range(1, line_count + 1))
        )
    lines = CsvFeed(own_session, str(tmp_path)).lines().collect()

    assert len({row.line_id for row in lines}) == sum(line_counts.values())
    assert sorted(to_multiset((row.file_id,) for row in lines).values()) == sorted(
        line_counts.values()
    )
    assert all(
        row.line_text == (str(row.line_no) if row.line_no % 7 else "") for row in lines
    )


def test_extract_round_trips_commas_quotes_padding_and_line_breaks(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        " padded ",
        "two\nlines",
        "two\r\nlines",
        "back\\slash",
        "#hash",
        "李🔌",
        None,
    ]
    df = make_df(
        spark,
        "id int, text string, day date",
        [(n, text, "2026-03-07") for n, text in enumerate(texts)],
    )
    write_csv(df, str(tmp_path))
    assert to_multiset(
        read_extract(spark, str(tmp_path), dict(df.dtypes), multiline=True)
    ) == to_multiset(df)
    assert to_multiset(
        read_extract(spark, str(tmp_path), multiline=True)
    ) == to_multiset(df)


@pytest.mark.parametrize("odd_text", ['a,"b"', 'two\n\n"lines"'])
def test_large_multiline_extract_is_split_into_partitions(
    own_session, tmp_path, odd_text
):
    own_session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    df = make_df(
        own_session,
        "id int, text string",
        [(n, odd_text if n % 2 else "plain") for n in range(500)],
    )
    write_csv(df.coalesce(1), str(tmp_path))
    extract_df = read_extract(own_session, str(tmp_path), multiline=True)
    assert (
        to_multiset(extract_df) == to_multiset(df)
        and extract_df.rdd.getNumPartitions() > 4
    )


# Synthetic files, intentionally malformed.
@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "text", ["1,a\r\n2,b\r\n3,c\n", '1,"a"b"c"d\n2,b\n3,c\n', "1,a\n   \n2,b\n3,c"]
)
def test_mixed_line_endings_misplaced_quotes_and_blank_lines_do_not_drop_rows(
    spark, tmp_path, text, multiline
):
    (tmp_path / "rows.csv").write_bytes(f"id,text\n{text}".encode())
    rows = read_extract(spark, str(tmp_path), multiline=multiline).collect()
    assert [row.id for row in rows] == [1, 2, 3] and rows[1:] == [(2, "b"), (3, "c")]


def test_multiline_records_support_lf_and_crlf(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(
        b'\nid,text\r\n1,"a\r\nb"\r\n \n2,"c\n"\n3,d\r\n'
    )
    assert to_multiset(
        read_extract(spark, str(tmp_path), multiline=True)
    ) == to_multiset([(1, "a\r\nb"), (2, "c\n"), (3, "d")])


@pytest.mark.parametrize("damaged", [{0}, {0, 50}])
def test_unclosed_quote_affects_only_its_line_or_raises_in_multiline_mode(
    spark, tmp_path, damaged
):
    # Synthetic lines, intentionally malformed.
    lines = (f'{n},"open' if n in damaged else f"{n},plain" for n in range(100))
    (tmp_path / "rows.csv").write_text("\n".join(["id,text", *lines]))
    assert [row.id for row in read_extract(spark, str(tmp_path)).collect()] == list(
        range(100)
    )
    with pytest.raises(VerificationError, match="record 2 of .*rows.csv"):
        read_extract(spark, str(tmp_path), multiline=True)


def test_random_text_round_trips_through_extracts_and_landing_lines(spark, tmp_path):
    rng = Random(6)
    column_types = {"id": "int", "a": "string", "b": "string"}

    def generate_rows(alphabet):
        return [
            (n, *("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in "ab"))
            for n in range(3000)
        ]

    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        return (buffer.getvalue(),)

    extract_rows, landing_rows = generate_rows('a,"" \t\\#\'é\r\n'), generate_rows(
        'a,"" \t\\#\'é'
    )
    write_csv(make_df(spark, to_ddl(column_types), extract_rows), str(tmp_path))
    assert to_multiset(
        read_extract(spark, str(tmp_path), column_types, multiline=True)
    ) == to_multiset(extract_rows)
    assert to_multiset(
        parse_lines(
            make_df(spark, "line_text string", map(to_csv_line, landing_rows)),
            column_types,
        )
    ) == to_multiset(landing_rows)


def test_standalone_csv_is_read_with_expected_column_types(spark, tmp_path):
    expected_schema = StructType.fromDDL("zip string, id bigint")
    (tmp_path / "good.csv").write_text("id,zip,day\n1,00501,2026-03-07\n")
    (tmp_path / "bad.csv").write_text("id,zip\none,00501\n")
    df = read_rows(spark, str(tmp_path / "good.csv"), expected_schema)
    assert df.dtypes == [("id", "bigint"), ("zip", "string"), ("day", "date")]
    assert df.collect() == [(1, "00501", date(2026, 3, 7))]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_rows(spark, str(tmp_path / "bad.csv"), expected_schema).collect()


@pytest.mark.parametrize("publish", [publish_parquet, publish_json])
def test_publish_round_trips_and_overwrites_previous_output(spark, tmp_path, publish):
    schema = "text string, at timestamp_ntz, price decimal(10,2), never_set int"
    df = make_df(
        spark,
        schema,
        [
            (text, "2026-03-07 09:41:00.000123", "0.10", None)
            for text in ("", None, ' "é" ')
        ],
    )
    result = publish(df, str(tmp_path), {"texts": "count(text)"})
    assert (to_multiset(result.rows), result.row_count, result.metrics) == (
        to_multiset(df),
        3,
        {"texts": 2},
    )

    empty_result = publish(df.where("price < 0"), str(tmp_path))
    assert empty_result.row_count == 0 and empty_result.rows.dtypes == df.dtypes


def test_publish_rejects_overwriting_its_own_input(spark, tmp_path):
    result = publish_parquet(spark.range(5), str(tmp_path / "the [output]"))
    with pytest.raises(UsageError, match="own input"):
        publish_parquet(
            spark.range(9).join(result.rows, "id"), str(tmp_path / "the [output]")
        )
    assert result.rows.count() == 5
