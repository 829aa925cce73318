"""Bitmap encoding of the days or weeks in which a SKU had sales.

A year takes six 64-bit words per SKU at daily grain, or one at weekly grain. These words are
shuffled and joined to the catalog instead of one row per SKU and period.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr

from shelfcast.operators.facts import filter_valid_facts

WORD_BITS = 64


def selling_bitmaps(sales: DataFrame, period: str, *extra_aggs: Column) -> DataFrame:
    """Build a `bits` bitmap per SKU and `word`, marking each `period` with a row of positive units.

    `extra_aggs` are additional aggregates computed over the same rows.
    """
    word = expr(f"CAST(floor({period} / {WORD_BITS}) AS INT) AS word")
    bits = expr(f"bit_or(shiftleft(1L, pmod({period}, {WORD_BITS}))) AS bits")
    return (
        filter_valid_facts(sales, "sku_id")
        .filter("goods_num > 0")
        .groupBy("sku_id", word)
        .agg(bits, *extra_aggs)
    )


def with_window_bits(bitmaps: DataFrame, length: int) -> DataFrame:
    """Add `window_bits`, where period p is set if any of p to p + length - 1 is set in `bits`."""
    if not 1 <= length <= WORD_BITS:
        raise ValueError(f"a window spans 1 to {WORD_BITS} periods")
    shifted = " | ".join(f"shiftrightunsigned(bits, {lag})" for lag in range(length))
    carry = (
        " | ".join(f"shiftleft(bits, {WORD_BITS - lag})" for lag in range(1, length))
        or "0L"
    )
    words = f"stack(2, word, bits, {shifted}, word - 1, 0L, {carry}) AS (word, bits, window_bits)"
    keys = [name for name in bitmaps.columns if name not in ("word", "bits")]
    return (
        bitmaps.selectExpr(*keys, words)
        .filter("window_bits <> 0")
        .groupBy(*keys, "word")
        .agg(bit_or("bits").alias("bits"), bit_or("window_bits").alias("window_bits"))
    )


def explode_bitmaps(bitmaps: DataFrame, bits_col: str = "bits") -> DataFrame:
    """Return one row per set bit, with its position `bit` and the corresponding `period`."""
    return (
        bitmaps.selectExpr("*", f"explode(sequence(0, {WORD_BITS - 1})) AS bit")
        .filter(f"getbit({bits_col}, bit) = 1")
        .selectExpr("*", f"word * {WORD_BITS} + bit AS period")
    )
