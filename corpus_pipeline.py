"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The first four return documents with the input
columns; the last returns the packing plan. In every stage, texts are never truncated, ties are
broken by the smaller id, extra columns (including nulls) pass through regardless of name, and empty
input gives empty output. To persist every stage's output and write the token sequences:

    spark-submit corpus_pipeline.py --input TABLES --output FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.language_id import fit_language_profiles, filter_by_language
from shelfcast.llm.line_dedup import drop_repeated_blocks
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.packing import assemble_sequences, pack_documents
from shelfcast.llm.queries import read_table
from shelfcast.llm.tokens import Tokenizer
from shelfcast.session import build_session
from shelfcast.sources.scratch import MaterialiseFn, materialize, temporary_tables


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Null, empty and letterless texts are dropped. Duplicate rows and rows with a null id or label
    get no special handling. A corpus with no labels is returned unfiltered.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents and recompute `n_chars`.

    Documents whose text is entirely removed are dropped; null and empty texts are left unchanged.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_repeated_blocks(docs).withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null and wordless texts are kept without clustering. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`, if it has any.

    Null and empty texts are kept. Each row is checked independently, regardless of its id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a training sequence, splitting only documents that are too long.

    A null or empty text becomes a single end token. Rows with a null id are dropped, and a
    duplicate id is packed once.
    """
    return pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input gives an empty packing plan.

    Each result is written as Parquet to the shared checkpoint directory and read back, so losing an
    executor never recomputes an earlier stage. Only the final result is retained after the call.
    """
    with temporary_tables(spark) as materialize_temp:
        _, plan = _run_stages(spark, sf_dir, materialize_temp, materialize)
    return plan


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, int]:
    """Write each stage's result and the padded `sequences` as new tables, and return row counts.

    The plan's token counts refer to the cleaned texts, so sequences are built from those rather
    than the input. Each table is `<output_dir>/<name>.parquet`; the job fails if one already exists.
    """
    tables = {}

    def write_table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}.parquet")
        tables[name] = read_table(spark, output_dir, name)
        return tables[name]

    cleaned_docs, plan = _run_stages(spark, sf_dir, write_table, write_table)
    write_table(assemble_sequences(cleaned_docs, plan, Tokenizer(spark)), "sequences")
    return {name: df.count() for name, df in tables.items()}


def _run_stages(
    spark: SparkSession,
    sf_dir: str,
    store_docs: MaterialiseFn,
    store_plan: MaterialiseFn,
) -> tuple[DataFrame, DataFrame]:
    """Return the documents that pass every filter, and their packing plan."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = store_docs(stage(spark, docs, sf_dir), name)
    return docs, store_plan(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the resulting tables"
    )
    options = parser.parse_args()
    for name, n_rows in export(build_session(), options.input, options.output).items():
        print(f"{name}: {n_rows} rows")


if __name__ == "__main__":
    main()
