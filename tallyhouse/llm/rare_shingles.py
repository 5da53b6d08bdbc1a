"""Exact candidate pruning for documents that are all similar, such as pages generated from one template.

When every set is sorted by ascending shingle frequency, two sets that meet the threshold must share a shingle in
their prefixes (the prefix and positional filters of Xiao et al., 2008). Template shingles sort last, so documents
become candidates only if they share non-template text or have almost none.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import apply_text_udf
from tallyhouse.llm.shingles import hash_shingles
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.scratch import Workspace


def by_rare_shingles(
    texts: DataFrame, width: int, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Assign texts (id, payload) to candidate groups (grp, id) so every pair meeting the threshold shares a group."""
    hashes = apply_text_udf(
        lambda text: hash_shingles(text, width).view("int64"),
        "payload",
        "array<bigint>",
    )
    shingle_sets = texts.distinct().select(
        "id", F.hash("payload").alias("variant"), hashes.alias("hashes")
    )
    shingles = shingle_sets.selectExpr(
        "id", "variant", "size(hashes) AS size", "explode_outer(hashes) AS grp"
    )
    ranked = join_lookup(shingles, shingles.groupBy("grp").count(), "grp").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY id, variant ORDER BY count, grp) - 1 AS place",
    )

    # At threshold t, the symmetric difference of two matching sets is at most (1 - t) / (1 + t) of their summed
    # sizes, and it includes every shingle ranked before their first shared one.
    num = threshold.numerator
    denom = threshold.denominator
    prefixes = ranked.where(f"count > 1 AND {denom}L * place <= {denom - num}L * size")
    prefixes = prefixes.selectExpr(
        "grp", "id", f"{denom - num}L * size - {denom + num}L * place AS slack"
    )
    prefixes = workspace.store(prefixes, "early-shingles")
    max_slack = prefixes.groupBy("grp").agg(F.max("slack").alias("most"))
    return (
        join_lookup(prefixes, max_slack, "grp")
        .where("slack + most >= 0")
        .select("grp", "id")
    )
