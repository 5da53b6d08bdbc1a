"""Tests for each corpus pipeline stage using injected cases. The low-quality text and the credential are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import recipes
from tallyhouse.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from tallyhouse.runtime.scratch import materialise
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.samples import query_corpus
from tests.support import to_multiset

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


@pytest.fixture(scope="module")
def corpus(spark, datasets, tmp_path_factory):
    """Extend a sample corpus with a clean text, its exact and near duplicates, a low-quality text and one with a secret."""
    high_quality_sql = "SELECT text FROM documents NATURAL JOIN labels WHERE quality = 1 AND n_chars > 2000 ORDER BY doc_id DESC"
    (clean_text,), (other_text,), *_ = query_corpus(datasets["sf0.1"], high_quality_sql)
    texts = [
        clean_text,
        clean_text,
        replace_random_words(clean_text, 2, 0),
        "$$$ ".join(other_text.split()),
        f"{other_text} api_key=MadeUp_0123456789",
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    injected_df = documents(
        spark, [(doc_id, text, "planted") for doc_id, text in enumerate(texts, 9000)]
    )
    read_corpus(spark, datasets["sf0.001"], "documents").union(
        injected_df
    ).write.parquet(f"{data_dir}/documents.parquet")
    (data_dir / "labels.parquet").symlink_to(f"{datasets['sf0.001']}/labels.parquet")
    return str(data_dir), texts


def test_tokenized_output_reflects_every_stage(spark, corpus):
    data_dir, texts = corpus
    tokens_df = corpus_pipeline.run(spark, data_dir)
    decoded = tokens_df.select(
        "doc_id", recipes.load_multilingual_codec(spark).decode("ids").cast("string")
    ).collect()
    assert max(Counter(doc_id for doc_id, _ in decoded).values()) == 2
    expected = [
        (9000, texts[0]),
        (9004, texts[4].replace("MadeUp_0123456789", "[SECRET]")),
    ]
    assert to_multiset(row for row in decoded if row[0] >= 9000) == to_multiset(
        expected * 2
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, datasets, name):
    docs = documents(spark, make_edge_case_rows())
    result_df = materialise(
        STAGES[name](spark, with_conflicting_columns(docs), datasets["sf0.001"]), name
    )
    empty_result_df = STAGES[name](spark, docs.limit(0), datasets["sf0.001"])
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
    if name == "bpe_encoding":
        assert to_multiset(
            result_df.selectExpr("doc_id", "n_tokens > 0")
        ) == to_multiset((doc_id, bool(text)) for doc_id, text in make_edge_case_rows())
        return
    assert (
        tuple(result_df.columns) == DOCUMENT_COLUMNS and result_df.dtypes == docs.dtypes
    )
    output_rows = to_multiset(result_df.select("doc_id", "text"))
    input_rows = to_multiset(make_edge_case_rows())
    output_word_count, input_word_count = (
        sum(len((text or "").split()) for _, text in rows.elements())
        for rows in (output_rows, input_rows)
    )
    stage_checks = {
        "quality_classifier": output_rows <= input_rows
        and make_edge_case_rows()[7] in output_rows,
        "near_dedup": output_rows == to_multiset(set(input_rows)),
        "secret_scan": output_rows == input_rows,
        "source_mix": abs(output_word_count - 1.5 * input_word_count) <= 0.5,
    }
    assert stage_checks[name]
