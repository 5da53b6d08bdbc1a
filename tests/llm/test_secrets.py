"""Tests for secret scanning. All credentials are synthetic."""

import re
from dataclasses import replace
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from tallyhouse.llm import queries, secret_ledger
from tallyhouse.llm.secret_ledger import SecretLedger
from tallyhouse.llm.secret_rules import BASE_RULES, SecretRule, mask_spans
from tallyhouse.sources.dataset import table_path
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import simulate_large_tables, to_multiset, get_executed_plan, make_df

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP0" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HISTORY_SCHEMA = "path string, revision int, text string"


def reference_secret_summary(doc_id, text):
    spans_by_kind = {
        "assign": [
            match.span()
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 12
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 18
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 16
        ],
    }
    spans = sorted(
        ((kind, *span) for kind, spans in spans_by_kind.items() for span in spans),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_spans_match_reference_regex_search(spark, tmp_path):
    fragments = [
        *'token|API_KEY|Secret|toKen|=|: |"| |\n|🔌é|short|AKIA'.split("|"),
        HEX,
        HEX[1:],
        ACCESS,
    ]
    rng = Random(4)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    rows = [*make_edge_case_rows(), (99, f"🔌{HEX} " * 20_000), *enumerate(texts, 100)]
    documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert to_multiset(findings_df) == to_multiset(
        reference_secret_summary(doc_id, text or "") for doc_id, text in rows
    )
    assert not re.search("Python|Arrow", get_executed_plan(findings_df))


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    history = [
        ("a", 1, f"key {HEX}"),
        ("a", 2, "gone"),
        ("copy of a", 1, f"key {HEX}"),
        ("b", 1, None),
        ("b", 2, ""),
    ]
    updated_history_df = make_df(
        spark, HISTORY_SCHEMA, [*history, ("c", 1, f"key {HEX}"), ("c", 2, f"{HEX}00")]
    )
    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], least_length=17)]

    def scan(versions_df, rules):
        ledger = SecretLedger(spark, str(tmp_path / "the [ledger]"), rules)
        num_scanned = ledger.update(versions_df)
        return num_scanned, set(
            to_multiset(
                ledger.annotate(versions_df)
                .where("size(secrets) = 1")
                .select("path", "revision")
            )
        )

    assert scan(make_df(spark, HISTORY_SCHEMA, history), BASE_RULES) == (
        9,
        {("a", 1), ("copy of a", 1)},
    )
    assert scan(updated_history_df, BASE_RULES) == (
        3,
        {("a", 1), ("copy of a", 1), ("c", 1), ("c", 2)},
    )
    assert scan(updated_history_df, stricter_rules) == (4, {("c", 2)})
    assert scan(updated_history_df, BASE_RULES) == (
        0,
        {("a", 1), ("copy of a", 1), ("c", 1), ("c", 2)},
    )


def test_duplicate_ledger_entries_are_reported_once(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path), [SecretRule("x", "x+")])
    versions_df = make_df(spark, HISTORY_SCHEMA, [("a", 1, "axx")])
    ledger.update(versions_df)
    spark.read.parquet(str(tmp_path)).write.mode("append").parquet(str(tmp_path))
    assert ledger.scan(versions_df).select(
        "secrets.start", "secrets.end"
    ).collect() == [([1], [3])]


def test_masks_secrets_and_preserves_other_text(spark, tmp_path):
    cases = {
        f'é token = "{HEX}" and {ACCESS}': 'é token = "[SECRET]" and [SECRET]',
        f"password: x{HEX}-{HEX}y🔌": "password: [SECRET]🔌",
        "see db://ann:made-up@host/x or http://host:80/a": "see db://ann:[SECRET]@host/x or http://host:80/a",
        "a\n-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----\nb": "a\n[SECRET]\nb",
        f"Bearer {'Zz' * 20} ghp_{'X' * 36} eyJ{'X' * 9}.eyJ{'Y' * 9}.{'Z' * 16}": "Bearer [SECRET] [SECRET] [SECRET]",
    }
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *enumerate(cases, 20)])
    )
    scanned_df = SecretLedger(spark, str(tmp_path)).scan(docs)
    assert sorted(scanned_df.columns) == sorted(docs.columns)
    masked_df = scanned_df.select("doc_id", mask_spans(F.col("text"), F.col("secrets")))
    assert to_multiset(masked_df) == to_multiset(
        [*make_edge_case_rows(), *enumerate(cases.values(), 20)]
    )


def test_empty_table_has_no_findings(spark, tmp_path):
    assert (
        SecretLedger(spark, str(tmp_path / "ledger"))
        .scan(documents(spark, []))
        .collect()
        == []
    )


def test_findings_are_broadcast_only_within_size_limit_with_identical_results(
    own_session, tmp_path, monkeypatch
):
    versions_df = make_df(
        simulate_large_tables(own_session),
        HISTORY_SCHEMA,
        [(f"{n}.txt", 1, "a" + "x" * (n % 3)) for n in range(30)],
    )
    ledger = SecretLedger(own_session, str(tmp_path), [SecretRule("x", "x+")])
    broadcast_join_df = ledger.scan(versions_df)
    monkeypatch.setattr(
        secret_ledger,
        "BROADCAST_LIMIT_BYTES",
        secret_ledger.BYTES_PER_BROADCAST_FINDING,
    )
    shuffle_join_df = ledger.annotate(versions_df)
    assert "Broadcast" in get_executed_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_executed_plan(shuffle_join_df)
    assert (
        sorted(broadcast_join_df.collect()) == sorted(shuffle_join_df.collect())
        and shuffle_join_df.where("size(secrets) = 1").count() == 20
    )
