"""Tests for assigning the sample slots of a source mix to shards."""

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.shard_draws import sample_slots
from tests.support import to_multiset


@pytest.mark.parametrize(
    "quotas", [[], [0], [3, 0, 2], [32], [2000, *[9] * 400]], ids=len
)
def test_quotas_are_met_exactly_within_shard_capacity(spark, quotas):
    slots = sample_slots(
        spark, np.array(quotas, np.int64), shard_slots=16, seed=0
    ).collect()
    expected = [
        (source, draw) for source, quota in enumerate(quotas) for draw in range(quota)
    ]
    assert to_multiset((slot.source_no, slot.draw) for slot in slots) == to_multiset(
        expected
    )
    assert all(size <= 16 for size in Counter(slot.shard for slot in slots).values())


def test_per_shard_counts_match_multinomial_mean_and_variance(spark):
    slots_df = sample_slots(spark, np.array([16_000, 48_000]), shard_slots=64, seed=0)
    counts = [
        row["count"]
        for row in slots_df.where("source_no = 0 AND shard < 900")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert np.mean(counts) == pytest.approx(64 / 4, rel=0.03)
    assert np.var(counts) == pytest.approx(64 * 3 / 16, rel=0.15)
