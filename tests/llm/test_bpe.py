"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.errors import UsageError
from tallyhouse.llm import queries, recipes
from tallyhouse.llm.bpe import SPLIT_PATTERN, BytePairCodec, Vocabulary
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.llm.samples import query_corpus
from tests.support import to_multiset, get_executed_plan, make_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], recipes.RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


def test_query_digests_match_tiktoken(spark, datasets, expected_ids):
    def expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = queries.token_round_trip(spark, datasets["sf0.01"])
    rows = query_corpus(datasets["sf0.01"], "SELECT doc_id, text FROM documents")
    assert to_multiset(actual) == to_multiset(expected_row(*row) for row in rows)
    assert get_executed_plan(actual).count("encode_texts") == 1


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from(" \n'sa1\x1c\x85")
        )
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, texts
):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("fewest_in_step", [1, 10**9])
def test_batched_and_per_piece_merges_break_ties_leftmost_first(
    monkeypatch, fewest_in_step
):
    monkeypatch.setattr("tallyhouse.llm.bpe.FEWEST_IN_STEP", fewest_in_step)
    rng = Random(2)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=size % 70)) for size in range(700)]
    assert Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == [
        *map(make_tiktoken_encoder(ranks), texts)
    ]


def test_edge_case_rows_and_very_long_piece_round_trip(spark, expected_ids):
    codec = BytePairCodec.from_file(
        spark, f"file:{os.environ['TOKENIZER_DIR']}/{recipes.RANK_FILE}"
    )
    rows = [*make_edge_case_rows(), (20, "ab" * 30_000), (21, "<|endoftext|>")]
    encoded = with_conflicting_columns(documents(spark, rows)).withColumn(
        "ids", codec.encode()
    )
    actual = encoded.select("doc_id", "ids", codec.decode("ids")).collect()
    assert actual == [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert documents(spark, []).select(codec.decode(codec.encode())).collect() == []


def test_decodes_unknown_ids_to_null_and_partial_utf8_to_raw_bytes(spark):
    ids_df = make_df(
        spark,
        "ids array<int>",
        [([195],), (None,), ([97, None],), ([97, 256],), ([-1],), ([],), ([98],)],
    )
    decoded = ids_df.select(BytePairCodec(spark, BYTE_RANKS).decode("ids")).collect()
    assert [row[0] for row in decoded] == [b"\xc3", None, None, None, None, b"", b"b"]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(UsageError):
        Vocabulary({b"a": 0})
