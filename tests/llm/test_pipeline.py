"""End-to-end pipeline tests on a synthetic corpus with one case for each stage."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

import corpus_pipeline
from shelfcast.llm.tokens import Tokenizer
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import small_table
from tests.llm.support import (
    assert_columns_pass_through,
    collect_by_id,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 20)
TEXTS = {
    1: f"{generate_text(1, 200)}\n{PASSAGE}",
    2: generate_text(2, 30_000),
    10: None,
    11: "",
    12: "12345 !!!",
    20: f"{generate_text(1, 200)}\n{PASSAGE}",
    21: f"{PASSAGE}\n{generate_text(21, 80)}",
    30: f"{generate_text(1, 199)} end",
    40: f"{generate_text(40, 50)} {ITEM}",
}


def write_tables(spark, data_dir, doc_rows, benchmark_rows):
    tables = {
        "documents": (doc_rows, SCHEMA),
        "benchmark": (benchmark_rows, "item_id long, text string"),
    }
    for name, table in tables.items():
        with_clashing_columns(small_table(spark, *table)).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output, forcing one retry of every task that reads its input."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    rows = [(n, text, "xx" if n % 2 else None, None, None) for n, text in TEXTS.items()]
    rows += [rows[1], (None, generate_text("no id", 50), "xx", "web", 0)]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, [(1, ITEM), (2, None)]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        flaky_df = docs.selectExpr("struct(*) AS row").coalesce(2)
        flaky_df = flaky_df.mapInArrow(fail_on_first_attempt, flaky_df.schema).select(
            "row.*"
        )
        docs = results[name] = materialize(stage(spark, flaky_df, data_dir), name)
    return results


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [None, 1, 2, 2, 20, 21, 30, 40]),
        ("line_dedup", [1, 2, 21, 30, 40]),
        ("near_dedup", [1, 2, 21, 40]),
        ("decontaminate", [1, 2, 21]),
    ],
)
def test_each_stage_drops_expected_documents(outputs, stage, kept):
    assert [row.doc_id for row in outputs[stage].orderBy("doc_id").collect()] == kept
    assert_columns_pass_through(outputs[stage], outputs["input"])


def test_line_dedup_persists_downstream_and_remaining_documents_are_packed(outputs):
    deduped_doc = collect_by_id(outputs["decontaminate"])[21]
    assert (deduped_doc.text, deduped_doc.n_chars) == (
        generate_text(21, 80),
        len(generate_text(21, 80)),
    )
    assert {row.doc_id for row in outputs["pack"].collect()} == {1, 2, 21}


def test_exported_sequences_contain_cleaned_text_tokens(spark, tmp_path):
    rows = [(n, TEXTS[n], "xx", None, None) for n in (1, 11, 20, 21, 30, 40)]
    data_dir = write_tables(spark, tmp_path, rows, [(1, ITEM)])
    output_dir = str(tmp_path / "output")
    counts = corpus_pipeline.export(spark, data_dir, output_dir)
    assert counts == dict(
        language_id=5, line_dedup=4, near_dedup=3, decontaminate=2, pack=2, sequences=1
    )
    _, tokens, segments = spark.read.parquet(f"{output_dir}/sequences.parquet").first()
    cleaned_df = small_table(
        spark, [(1, TEXTS[1]), (21, generate_text(21, 80))], "doc_id long, text string"
    )
    expected = dict(
        cleaned_df.select("doc_id", Tokenizer(spark).encode("text")).collect()
    )
    assert {
        seg.doc_id: tokens[seg.position :][: seg.n_tokens] for seg in segments
    } == expected
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.export(spark, data_dir, output_dir)


def test_pipeline_handles_empty_corpus_and_cleans_up_temporary_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*-temporary-*"))
