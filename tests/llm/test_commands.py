"""End-to-end CLI tests for the text operators, passing each command's output to the next."""

import json
import os

import pytest

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.recipes import RANK_FILE
from tallyhouse.sources.dataset import table_path
from tests.support import to_multiset


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command and returns its output directory, named after the command."""

    def run_command(command, *flags, **options):
        output_dir = str(tmp_path / command)
        option_args = [f"--{name}={value}" for name, value in options.items()]
        assert main([command, *flags, *option_args, f"--output={output_dir}"]) == 0
        return output_dir

    return run_command


def test_pipeline_converts_documents_to_training_blocks(spark, run, datasets, tmp_path):
    source, labels = (
        table_path(datasets["sf0.001"], name) for name in ("documents", "labels")
    )
    ranks = f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    model = tmp_path / "model"
    assert (
        main(
            [
                "train-quality",
                f"--source={source}",
                f"--labels={labels}",
                f"--model={model}",
            ]
        )
        == 0
    )
    filtered = run("filter-quality", "--least-score=0.5", source=source, model=model)
    deduplicated = run("deduplicate", source=filtered, threshold=0.9)
    scanned = run(
        "scan-licenses",
        source=run("scan-secrets", source=deduplicated, ledger=tmp_path / "ledger"),
    )
    encoded = run("encode", source=scanned, ranks=ranks)
    blocks = run(
        "mix",
        "--block-tokens=64",
        "--weights",
        "src1=1",
        "src2=1",
        source=encoded,
        budget=0.02,
    )

    assert (
        200
        > spark.read.parquet(filtered).count()
        > spark.read.parquet(deduplicated).count()
        > 100
    )
    text_dfs = (
        spark.read.parquet(path)
        for path in (scanned, run("decode", source=encoded, ranks=ranks))
    )
    assert to_multiset(next(text_dfs).select("doc_id", "text")) == to_multiset(
        next(text_dfs).select("doc_id", "text")
    )
    token_counts = (
        spark.read.parquet(blocks)
        .selectExpr("source", "size(tokens) AS size")
        .groupBy("source")
        .sum()
        .collect()
    )
    assert len(token_counts) == 2 and token_counts[0][1] == token_counts[1][1]
    assert (
        main(["mix", f"--source={encoded}", "--weights=src1", f"--output={blocks}"])
        == 1
    )


def test_page_chat_and_vector_commands(spark, run, datasets, tmp_path, capsys):
    pages, chats, vectors = (
        table_path(datasets["sf0.001"], name)
        for name in ("pages", "conversations", "embeddings")
    )
    signatures = run("fingerprint", source=run("extract-text", source=pages))
    assert spark.read.parquet(signatures).columns == ["page_id", "url", "signature"]

    (tmp_path / "tools.json").write_text("{}")
    transcripts = spark.read.parquet(
        run("format-chats", source=chats, tools=tmp_path / "tools.json")
    ).collect()
    assert (
        sum(len(json.loads(row.transcript)["messages"]) for row in transcripts)
        == spark.read.parquet(chats).count()
    )

    neighbours = run(
        "find-neighbours", "--measure", source=vectors, queries=vectors, count=3
    )
    assert (
        spark.read.parquet(neighbours).count() == 1500
        and "recall" in capsys.readouterr().out
    )
