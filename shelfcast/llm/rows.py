"""Row deduplication for operators whose results reference documents by id.

Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one with
the smallest text hash is kept, so every scan selects the same text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, substring, unhex, xxhash64


def text_key(text_col: str) -> Column:
    """Return a 128-bit hash to use as a join key for results that depend only on the text."""
    return unhex(substring(sha2(text_col, 256), 1, 32))


def deduplicate_by_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Keep the first row per non-null key. Each task drops local duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    ranked = df.filter(col(key).isNotNull()).withColumn("place", row_number)
    return ranked.filter("place = 1").drop("place")


def compute_text_features(docs: DataFrame, *columns: Column) -> DataFrame:
    """Return `doc_id` and the given text features once per document, without shuffling text."""
    features = docs.select("doc_id", xxhash64("text").alias("text_hash"), *columns)
    return deduplicate_by_key(features, "doc_id", "text_hash").drop("text_hash")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, with all of its original columns in the `row` struct."""
    rows = docs.select("doc_id", struct("*").alias("row"))
    tiebreaker = col("row").dropFields("text").cast("string")
    return deduplicate_by_key(rows, "doc_id", xxhash64("row.text"), tiebreaker)
