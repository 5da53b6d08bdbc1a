"""Tests for the shared column expressions and helpers."""

import subprocess
import sys
from bisect import bisect_left
from itertools import accumulate

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tallyhouse.llm.columns import count_below, prefix_sums
from tallyhouse.llm.licenses import LicenseScanner
from tallyhouse.llm.sampling import bounded_sample
from tests.support import to_multiset, make_df


def test_binary_search_and_prefix_sums_match_python(spark):
    cases = [
        ([n // 3 for n in range(size)], value)
        for size in range(20)
        for value in (-1, 0, 2, 5, 9)
    ]
    df = make_df(spark, "numbers array<int>, value int", cases)
    actual = df.select(
        count_below(F.col("numbers"), F.col("value")), prefix_sums(F.col("numbers"))
    ).collect()
    assert actual == [
        (bisect_left(numbers, value), list(accumulate(numbers)))
        for numbers, value in cases
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        to_multiset(bounded_sample(spark.range(9000, numPartitions=n), "id", 300))
        for n in (1, 7)
    )
    assert sample_a == sample_b and sample_a.total() == 300
    assert bounded_sample(spark.range(5), "id", 300).count() == 5


def test_pickled_task_helper_runs_without_library_installed(tmp_path):
    block_import = "import pickle, sys; sys.modules['tallyhouse'] = None"
    program = f"{block_import}; print(pickle.load(sys.stdin.buffer)(b'cc by nc')[2])"
    pickled = cloudpickle.dumps(LicenseScanner().report)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", program], input=pickled, cwd=tmp_path
        )
        == b"['cc-by-nc']\n"
    )
