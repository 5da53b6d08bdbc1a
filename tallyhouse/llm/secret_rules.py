"""Secret detection rules and masking, implemented as native Spark expressions."""

from __future__ import annotations

import hashlib
import json
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.columns import let, prefix_sums

SPANS_SCHEMA = "array<struct<start: int, end: int, secret_start: int, kind: string, rule_version: string>>"
MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """Finds leftmost, non-overlapping Java regex matches whose secret has at least ``least_length`` characters.

    The secret is the whole match or a capture ``group`` at its end. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so that any edit invalidates its results in the ledger."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: Column) -> Column:
        """Return the matches as ``SPANS_SCHEMA``, with zero-based, end-exclusive code point offsets.

        Spark does not expose match offsets, so they are computed as prefix sums of the match and gap lengths.
        """
        pattern = F.lit(self.pattern)
        lengths = F.zip_with(
            F.regexp_extract_all(text, pattern, 0),
            F.regexp_extract_all(text, pattern, self.group),
            lambda match, secret: F.struct(
                F.length(match).alias("match"), F.length(secret).alias("secret")
            ),
        )

        def build_span(length: Column, end: Column) -> Column:
            return F.struct(
                end - length["match"],
                end,
                end - length["secret"],
                F.lit(self.kind),
                F.lit(self.version),
            )

        def locate_spans(match_lengths: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(match_lengths))
            ends = prefix_sums(
                F.zip_with(
                    gaps,
                    match_lengths,
                    lambda gap, length: F.length(gap) + length["match"],
                )
            )
            candidates = F.zip_with(match_lengths, ends, build_span).cast(SPANS_SCHEMA)
            return F.filter(
                candidates,
                lambda span: span["end"] - span["secret_start"] >= self.least_length,
            )

        return F.when(text.rlike(self.pattern), let(lengths, locate_spans)).otherwise(
            empty_spans()
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]*+-----END [A-Z ]{11,31}-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule(
        "service_token",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,}",
    ),
    SecretRule("bearer", r"Bearer ([A-Za-z0-9+/_.=-]{32,})", 1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each secret, or run of overlapping secrets, with one ``mask``. Text without spans is unchanged.

    With starts and ends sorted independently, each unmasked segment runs from one end to the next start.
    """
    starts = F.concat(F.sort_array(spans["secret_start"]), F.array(F.length(text)))
    ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))

    def extract_unmasked(characters: Column) -> Column:
        def slice_segment(end: Column, start: Column) -> Column:
            return F.when(
                end <= start,
                F.array_join(F.slice(characters, end + 1, start - end), ""),
            )

        return F.zip_with(ends, starts, slice_segment)

    return F.when(
        F.size(spans) > 0, F.array_join(let(F.split(text, ""), extract_unmasked), mask)
    ).otherwise(text)
