"""Queries that run the operators with default settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    first,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.llm import near_dedup, neighbours
from shelfcast.llm.chat import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
    single_part_conversations,
)
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.detectors import PII_DETECTORS
from shelfcast.llm.language_id import fit_language_profiles, identify_languages
from shelfcast.llm.language_model import fit_language_model
from shelfcast.llm.line_dedup import deduplicate_lines
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.tokens import Tokenizer


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that each document duplicates from earlier documents."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan that assigns all document tokens to training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), Tokenizer(spark))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, then parse the output to compute sizes and digests per conversation.

    These verify that the template preserves the turns and the text under the loss mask. Single-part
    conversations are hashed in the task that renders them. SHA-256 digests cannot be merged across
    parts, so the texts of multi-part conversations, and only those, are shuffled again.
    """
    single_part = (
        single_part_conversations(events)
        .withColumn("is_sole", lit(True))
        .hint("shuffle_hash")
    )
    parts = format_conversations(events).join(single_part, ["conv_id", "part"], "left")
    turn_texts = transform(
        parse_turns("formatted"),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    parsed = parts.withColumns(
        {"listed": turn_texts, "trained": extract_loss_texts("formatted", "loss_spans")}
    )
    pending = when(col("is_sole").isNull(), struct("part", "listed", "trained"))
    conversations = parsed.groupBy("conv_id").agg(
        first(when(col("is_sole"), _digests("listed", "trained"))).alias("ready"),
        sort_array(collect_list(pending)).alias("pending"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    multi_part_digests = _digests(flatten("pending.listed"), flatten("pending.trained"))
    with_digests = conversations.withColumn(
        "digests", coalesce("ready", multi_part_digests)
    )
    return with_digests.select("conv_id", "digests.*", "formatted_chars")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans using profiles fitted on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )


def _digests(turn_texts: Column | str, loss_texts: Column | str) -> Column:
    loss_text = array_join(loss_texts, "")
    return struct(
        size(turn_texts).cast("long").alias("n_turns"),
        sha2(array_join(turn_texts, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
    )


def _is_held_out(folds: int) -> Column:
    """Return a predicate that selects one fold by id hash. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
