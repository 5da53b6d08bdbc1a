"""Tests for license scanning on synthetic notices, against a naive search and Python's boolean evaluation."""

import re
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_expressions import (
    LICENSE_CATEGORIES,
    evaluate_postfix,
    to_postfix,
)
from tallyhouse.llm.licenses import BASE_NOTICES, LicenseScanner
from tallyhouse.sources.dataset import table_path
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import to_multiset


def reference_license_summary(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = {tuple(phrase.split()): label for phrase, label in BASE_NOTICES.items()}
    matches = [
        (n, phrases[ngram])
        for n in range(len(words))
        for ngram in phrases
        if tuple(words[n : n + len(ngram)]) == ngram
    ]
    starts = [n for n, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_notice_positions_match_naive_search(spark, tmp_path):
    rng = Random(3)
    parts = "Under the|MIT\nLicense|APACHE license|Version_2.0|cc|BY-NC|sa|é| |SPDX-License-Identifier:".split(
        "|"
    )
    fragments = [
        part + separator for part in parts for separator in (" ", " ", ", ", "")
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    rows = [*make_edge_case_rows(), *enumerate(texts, 20), (999, "CC BY-NC " * 20_000)]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    actual = queries.license_findings(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        reference_license_summary(*row) for row in rows
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in actual
    )
    assert all((row.score > 0) == bool(row.labels) for row in actual)


@pytest.mark.parametrize(
    ("text", "expression", "terms"),
    [
        (
            "/* SPDX-License-Identifier: MIT OR Apache-2.0 */",
            "mit OR apache-2",
            "permissive",
        ),
        (
            "é spdx-license-identifier: (MIT or GPL-3.0+) AND CC-BY-NC-4.0.\nand on",
            "(mit OR gpl-3) AND cc-by-nc",
            "non-commercial",
        ),
        (
            "SPDX-License-Identifier: MIT OR (GPL-3.0 AND CC-BY-NC-4.0)",
            "mit OR gpl-3 AND cc-by-nc",
            "permissive",
        ),
        (
            "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0",
            "gpl-2 WITH classpath-exception-2",
            "weak-copyleft",
        ),
        (
            "SPDX-License-Identifier: LicenseRef-Ours AND (MIT OR",
            "licenseref-ours",
            "unknown",
        ),
        (
            "SPDX-License-Identifier: ) MIT, or an SPDX license identifier in prose",
            None,
            None,
        ),
        (
            "Under the MIT License or the GNU General Public License, version 3.",
            "mit OR gpl-3",
            "permissive",
        ),
        (
            "Code under the MIT License. Pictures CC BY-NC-ND.",
            "cc-by-nc-nd AND mit",
            "no-derivatives",
        ),
        ("All rights reserved. Released under the MIT License.", "mit", "permissive"),
        ("All rights reserved.", "all-rights-reserved", "reserved"),
        ("Permit license plates", None, None),
    ],
)
def test_notices_resolve_to_license_expression_and_category(text, expression, terms):
    assert LicenseScanner().report(text.encode())[3:5] == (expression, terms)


def test_parser_operator_precedence_matches_python():
    rng = Random(5)

    def generate_expression(depth):
        """Return the tokens and truth value of a random disjunction of conjunctions."""
        if not depth:
            return rng.choice([(["yes"], True), (["no"], False)])
        clauses = [
            [
                generate_expression(rng.randrange(depth))
                for _ in range(rng.randint(1, 3))
            ]
            for _ in range(2)
        ]
        text = " or ".join(
            " and ".join(" ".join(tokens) for tokens, _ in clause) for clause in clauses
        )
        return ["(", *text.split(), ")"], any(
            all(value for _, value in clause) for clause in clauses
        )

    for _ in range(200):
        tokens, expected = generate_expression(3)
        result = evaluate_postfix(
            to_postfix(tokens[1:-1]), {"yes": "permissive", "no": "reserved"}
        )
        assert (LICENSE_CATEGORIES[result.freedom] == "permissive") == expected


def test_empty_table_has_no_findings(spark):
    assert documents(spark, []).select(LicenseScanner().scan()).collect() == []
