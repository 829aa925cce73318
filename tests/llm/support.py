"""Test helpers for building small synthetic corpora and checking results."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from shelfcast.sources.tables import small_table
from tests.support import physical_plan

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo".split()
# Column names that could collide with the operators' internal columns.
CLASHING_COLUMNS = "row place key count lines found score spans kept part a.b".split()


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_clashing_columns(df):
    return df.select("*", *(lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS))


def make_documents(spark, rows):
    """Build documents from (id, text) pairs or a mapping, adding columns to test name collisions."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return with_clashing_columns(
        small_table(spark, rows, "doc_id long, text string").coalesce(2)
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_columns_pass_through(result_df, source_df):
    assert result_df.dtypes == source_df.dtypes
    assert [result_df.first()[name] for name in CLASHING_COLUMNS] == [
        f"my {name}" for name in CLASHING_COLUMNS
    ]


def assert_no_python_udfs_or_cross_joins(df):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(df))


def run_corpus_sql(corpus_dir, sql):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for file in Path(corpus_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(conn.sql(sql).arrow())
