"""Bloom filtering of a large table at scan time, ahead of an exact join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, get
from pyspark.sql.types import StringType

from shelfcast.sources.tables import small_table

BITS_PER_KEY = 16
# 8 MB. Beyond four million keys the bitmap saturates and the false positive rate rises.
MAX_WORDS = 2**20


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, plus false positives that a later join must drop.

    Each key in `keys_df` sets one hashed bit in a bitmap of bounded size, so `df` is not shuffled
    and the keys are not broadcast.
    """
    # Keys of other types or collations may match in a join even though their hashes differ.
    if any(
        side.select(key).schema[0].dataType != StringType() for side in (df, keys_df)
    ):
        return df
    num_words = min(keys_df.count() * BITS_PER_KEY // 64 + 1, MAX_WORDS)
    word_index = expr(f"INT(pmod(shiftright(xxhash64({key}), 6), {num_words}))")
    mask = expr(f"shiftleft(1L, INT(xxhash64({key}) & 63))")
    words = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    bitmap_subquery = small_table(
        df.sparkSession, [(bitmap,)], "bitmap array<bigint>"
    ).scalar()
    return df.filter(get(bitmap_subquery, word_index).bitwiseAND(mask) != 0)
