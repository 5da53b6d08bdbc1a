"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Sketch every text in one pass and deduplicate documents with identical shingle sets.
2. Cluster candidates: documents that share a band and pass a filter on their full signatures.
3. Shuffle only the candidates' texts, and verify links within each cluster on the full shingle sets.
4. Compute connected components over the verified links.

``group_links`` handles buckets and clusters of any size without enumerating pairs or capping groups. Large groups
that are not made up of duplicates are split by ``rare_shingles``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import UsageError
from tallyhouse.functions.text import quoted
from tallyhouse.llm.broadcasts import broadcast_helper
from tallyhouse.llm.columns import null_to_empty, apply_text_udf
from tallyhouse.llm.group_links import spanning_links
from tallyhouse.llm.rare_shingles import by_rare_shingles
from tallyhouse.llm.shingles import (
    SIGNATURE_LENGTH,
    CirculantMinHash,
    agreement_test,
    jaccard_test,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import hint_join_by_key_count, join_lookup
from tallyhouse.runtime.scratch import Workspace, materialise, materialise_with_count

# Join key for a text: its document id, plus a hash to distinguish texts that share an id.
TEXT_KEY = ["doc_id", "variant"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``width``-word shingle sets reach a Jaccard similarity of ``threshold``.

    Banding and the signature filter each miss a pair exactly at the threshold with probability at most ``miss_rate``,
    and more similar pairs far less often. The block sizes bound the work per task and never affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    seed: int = 0
    block_documents: int = 768
    block_text_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise UsageError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def band_length(self) -> int:
        """The length of the longest (most selective) band that stays within the miss rate."""
        lengths = range(1, SIGNATURE_LENGTH + 1)
        return max(
            (
                n
                for n in lengths
                if (1 - self.threshold**n) ** (SIGNATURE_LENGTH // n) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def least_agreement(self) -> int:
        """The number of matching coordinates that a linked pair reaches with probability at least 1 - ``miss_rate``."""
        n, p = SIGNATURE_LENGTH, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in cdf)


def find_near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each (doc_id, text) row to a connected component of near-duplicates.

    Returns doc_id, n_shingles, component_id (the smallest reachable id) and kept (whether that is the row's own id).

    Null texts and texts without words have no shingles or links. Texts are never truncated. Rows that share an id
    form one vertex with all of their links. A row with a null id has no links, gets a null component and is kept.
    Other columns are ignored, and empty input gives an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(_compute_sketches(docs, config), "sketches")
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = workspace.store(
            _deduplicate_shingle_sets(valid_sketches), "sets"
        )
        representatives = distinct_sets.selectExpr("digest", "doc_id AS holder")
        exact_links = join_lookup(
            valid_sketches.select("digest", "doc_id"), representatives, "digest"
        ).drop("digest")

        verified_links = _SimilarityJoin(docs, distinct_sets, config, workspace).links()
        roots = connected_components(verified_links.union(exact_links), workspace).toDF(
            "doc_id", "root"
        )
        components = join_lookup(
            sketches.select("doc_id", "n_shingles"), roots, "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "nvl(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )
        return materialise(components, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by smallest text and preserving all columns.

    All rows with a null id are kept. Texts are not shuffled as long as the ids to drop are few enough to broadcast.
    """
    components = find_near_duplicate_components(docs, config).where(
        "doc_id IS NOT NULL"
    )
    duplicates = (
        components.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    affected, count = materialise_with_count(duplicates, "duplicate-ids")
    unaffected = join_lookup(
        docs,
        hint_join_by_key_count(affected.select("doc_id"), count),
        "doc_id",
        "left_anti",
    )

    repeated_ids = affected.where("kept").select("doc_id")
    repeated_docs = join_lookup(
        docs,
        hint_join_by_key_count(repeated_ids, repeated_ids.count()),
        "doc_id",
        "left_semi",
    )
    rank = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy(
            "row.text", F.col("row").cast("string")
        )
    )
    ranked = repeated_docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row")
    ).withColumn("place", rank)
    return unaffected.union(ranked.where("place = 1").select("row.*"))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    hasher = broadcast_helper(
        docs.sparkSession, CirculantMinHash(config.width, config.seed)
    )
    schema = "n_shingles bigint, digest binary, payload binary"
    sketch = apply_text_udf(lambda text: hasher.value.sketch(text), "text", schema)
    sketches = docs.select(
        *_text_key(), F.octet_length("text").alias("weight"), sketch.alias("it")
    )
    return sketches.select(*TEXT_KEY, "weight", "it.*")


def _text_key() -> tuple[Column, Column]:
    return F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias(
        "variant"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct set with its first text's key and a surrogate ``id``, avoiding skew on repeated doc_ids."""
    first_text = F.min(F.struct(*TEXT_KEY, "weight")).alias("text")
    sets = sketches.groupBy("digest").agg(
        first_text, F.first("payload").alias("payload")
    )
    return sets.select(
        F.monotonically_increasing_id().alias("id"), "digest", "text.*", "payload"
    )


class _SimilarityJoin:
    """Finds verified links between materialised, distinct shingle ``sets`` whose payload is their signature."""

    def __init__(
        self,
        docs: DataFrame,
        sets: DataFrame,
        config: SimilarityConfig,
        workspace: Workspace,
    ) -> None:
        self._texts = docs.select(
            *_text_key(), null_to_empty("text").cast("binary").alias("payload")
        )
        self._sets = sets
        self._likeness = config
        self._work = workspace
        self._threshold = Fraction(config.threshold).limit_denominator()

    def links(self) -> DataFrame:
        """Return doc_id pairs that connect all linked sets."""
        candidates = self._suspects(
            self._band_buckets(), regroup=self._rare_shingle_buckets
        )
        min_weight = self._likeness.block_text_bytes // self._likeness.block_documents
        set_links = spanning_links(
            candidates.select(
                "grp", "id", F.greatest("weight", F.lit(min_weight)).alias("weight")
            ),
            self._texts_of(candidates),
            partial(
                jaccard_test, width=self._likeness.width, threshold=self._threshold
            ),
            self._likeness.block_text_bytes,
            self._work,
            regroup=lambda ids: self._suspects(self._rare_shingle_buckets(ids)),
        )
        doc_links = join_lookup(
            set_links.where("id != root"), candidates.select("id", "doc_id"), "id"
        )
        return join_lookup(
            doc_links, candidates.selectExpr("id AS root", "doc_id AS other"), "root"
        ).drop("id", "root")

    def _band_buckets(self) -> DataFrame:
        length = self._likeness.band_length
        starts = range(1, SIGNATURE_LENGTH - length + 2, length)
        bands = F.array(
            *(
                F.xxhash64(F.lit(start), F.substring("payload", start, length))
                for start in starts
            )
        )
        return self._sets.select(
            F.explode(bands).alias("grp"), "id", F.lit(1).alias("weight")
        )

    def _rare_shingle_buckets(self, ids: DataFrame) -> DataFrame:
        texts = self._texts_of(self._located(ids, "crowded"))
        return by_rare_shingles(
            texts, self._likeness.width, self._threshold, self._work
        ).withColumn("weight", F.lit(1))

    def _suspects(
        self,
        buckets: DataFrame,
        regroup: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return candidate sets with similar signatures within a bucket, with their text key and cluster (``grp``)."""
        prefilter = partial(agreement_test, least=self._likeness.least_agreement)
        signatures = self._sets.select("id", "payload")
        links = spanning_links(
            buckets,
            signatures,
            prefilter,
            self._likeness.block_documents,
            self._work,
            regroup,
        )
        members = connected_components(links, self._work).selectExpr(
            "root AS grp", "explode(array(node, root)) AS id"
        )
        return self._located(members.distinct(), "suspects")

    def _located(self, members: DataFrame, label: str) -> DataFrame:
        """Join each row's set id to that set's text key and weight, and materialise the result."""
        return self._work.store(
            members.join(self._sets.select("id", *TEXT_KEY, "weight"), "id"), label
        )

    def _texts_of(self, keyed_sets: DataFrame) -> DataFrame:
        """Look up each set's text as one (id, payload) row, even if the input row is duplicated."""
        set_count = keyed_sets.count()
        keys = hint_join_by_key_count(
            keyed_sets.select("id", *TEXT_KEY), set_count * (1 + len(TEXT_KEY))
        )
        texts, text_count = self._work.store_counted(
            self._texts.join(keys, TEXT_KEY).select("id", "payload"), "texts"
        )
        return (
            self._work.store(texts.distinct(), "distinct-texts")
            if text_count > set_count
            else texts
        )
