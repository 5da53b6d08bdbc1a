"""Detect licence notices and SPDX tags in a single Aho-Corasick pass over a text's words.

SPDX expressions and notices joined by "or" are parsed and evaluated to determine the text's licence category. Words
are runs of ASCII letters, digits and any non-ASCII characters; only A-Z is lowercased.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column

from tallyhouse.llm.columns import apply_text_udf
from tallyhouse.llm.license_expressions import (
    PRECEDENCE,
    LICENSE_CATEGORIES,
    evaluate_postfix,
    normalise_license_id,
    to_postfix,
)

# Notice phrases mapped to licence labels.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = BASE_NOTICES | {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Space-separated licence labels for each category.
LABELS_BY_CATEGORY = {
    "permissive": "0bsd apache-2 bsd bsd-2-clause bsd-3-clause bsl-1 cc-by cc0 isc mit public-domain unlicense zlib",
    "weak-copyleft": "epl lgpl mpl",
    "copyleft": "agpl cc-by-sa gpl gpl-2 gpl-3",
    "non-commercial": "cc-by-nc cc-by-nc-sa",
    "no-derivatives": "cc-by-nc-nd cc-by-nd",
    "reserved": "all-rights-reserved",
}
CATEGORY_BY_LABEL = {
    label: category
    for category, labels in LABELS_BY_CATEGORY.items()
    for label in labels.split()
}

SPDX_TAG = "spdx license identifier"
SPDX_TOKEN_PATTERN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.-]*(?<![.-])\+?)")
SPDX_TAG_END_PATTERN = re.compile(rb"(?i)identifier[ \t]*:")
NOTICE_CONFIDENCE = 0.9

# Translation table that lowercases word bytes and maps all other bytes to a space.
NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

REPORT_SCHEMA = (
    "n_words bigint, hits array<struct<word: bigint, phrase: string, label: string>>, labels array<string>, "
    "expression string, terms string, score double"
)


class PhraseMatch(NamedTuple):
    word: int
    phrase: str
    label: str | None

    @property
    def end(self) -> int:
        return self.word + self.phrase.count(" ") + 1


class LicenseScanner:
    def __init__(
        self,
        notices: Mapping[str, str] = NOTICES,
        category_by_label: Mapping[str, str] = CATEGORY_BY_LABEL,
    ) -> None:
        self._terms = dict(category_by_label)
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, SPDX_TAG: None}.items():
            normalised = b" ".join(
                phrase.encode().translate(NORMALISATION_TABLE).split()
            )
            self._automaton.add_word(
                f" {normalised.decode('latin-1')} ", (normalised.decode(), label)
            )
        self._automaton.make_automaton()

    def scan(self, text: Column | str = "text") -> Column:
        """Scan each text in full and return a ``REPORT_SCHEMA`` struct.

        ``hits`` lists all phrase matches, including overlaps, ordered by zero-based word index and then longest first.
        ``expression`` joins the distinct licence statements with AND, and ``terms`` is its licence category. Both are
        null if no statement is found, including for null or empty text. ``score`` is the confidence that a statement
        is present: 1 for an SPDX tag, otherwise increasing with the number of notices. The function preserves
        duplicate rows and other columns, and accepts empty DataFrames.
        """
        return apply_text_udf(self.report, text, REPORT_SCHEMA)

    def report(self, text: bytes) -> tuple:
        normalised = text.translate(NORMALISATION_TABLE)
        words = normalised.split()
        hits = sorted(self._hits(words), key=lambda hit: (hit.word, -hit.end))
        spdx_exprs, spdx_word_indices = self._tags(
            text, normalised, [hit for hit in hits if hit.label is None]
        )
        notice_hits = [
            hit for hit in hits if hit.label and hit.word not in spdx_word_indices
        ]
        notice_exprs = [
            to_postfix(tokens)
            for tokens in _group_license_alternatives(notice_hits, words)
        ]
        statements = sorted({*map(tuple, spdx_exprs + notice_exprs)})
        if not statements:
            return len(words), hits, [], None, None, 0.0
        labels = {hit.label for hit in hits if hit.label} | {
            token for expr in spdx_exprs for token in expr
        } - {*PRECEDENCE}
        # "All rights reserved" often precedes a licence grant, so ignore it unless there is no other statement.
        grants = [
            expr for expr in statements if self._terms.get(expr[-1]) != "reserved"
        ] or statements
        combined = evaluate_postfix(
            [*grants[0], *(token for expr in grants[1:] for token in (*expr, "and"))],
            self._terms,
        )
        score = 1.0 if spdx_exprs else 1 - (1 - NOTICE_CONFIDENCE) ** len(notice_exprs)
        return (
            len(words),
            hits,
            sorted(labels),
            combined.text,
            LICENSE_CATEGORIES[combined.freedom],
            score,
        )

    def _hits(self, words: Sequence[bytes]) -> Iterator[PhraseMatch]:
        padded_text = f" {b' '.join(words).decode('latin-1')} "
        previous_end = word_count = 0
        for match_end, (phrase, label) in self._automaton.iter(padded_text):
            word_count += padded_text.count(" ", previous_end, match_end)
            previous_end = match_end
            yield PhraseMatch(word_count - phrase.count(" ") - 1, phrase, label)

    def _tags(
        self, text: bytes, normalised: bytes, tags: Sequence[PhraseMatch]
    ) -> tuple[list[list[str]], set[int]]:
        """Return the postfix expression of each SPDX tag and the word indices those expressions cover.

        Expressions are parsed from the original text because normalisation removes parentheses and dots.
        """
        offsets = (
            [word.start() for word in re.finditer(rb"[^ ]+", normalised)]
            if tags
            else []
        )
        expressions, word_indices, position = [], set(), 0

        def iter_tokens() -> Iterator[str]:
            nonlocal position
            while match := SPDX_TOKEN_PATTERN.match(text, position):
                yield normalise_license_id(match[1].decode(), self._terms)
                position = match.end()

        for tag in tags:
            if tag_end_match := SPDX_TAG_END_PATTERN.match(text, offsets[tag.end - 1]):
                position = tag_end_match.end()
                if postfix := to_postfix(iter_tokens()):
                    expressions.append(postfix)
                    word_indices.update(range(tag.end, bisect_left(offsets, position)))
        return expressions, word_indices


def _group_license_alternatives(
    notices: Sequence[PhraseMatch], words: Sequence[bytes]
) -> list[list[str]]:
    """Return each statement's tokens, combining nearby notices separated by "or". On overlap, keep the first notice."""
    statements: list[list[str]] = []
    previous_end = 0
    for notice in notices:
        if notice.word < previous_end:
            continue
        if (
            statements
            and notice.word - previous_end <= 4
            and b"or" in words[previous_end : notice.word]
        ):
            statements[-1] += ["or", notice.label]
        else:
            statements.append([notice.label])
        previous_end = notice.end
    return statements
