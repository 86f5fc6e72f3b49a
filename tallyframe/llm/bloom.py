"""Bloom filter for selective joins, so that only the corpus rows that may match are shuffled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
)

from tallyframe.storage import generate_unique_name

# Maximum filter size in 64-bit words, capped because the filter is broadcast.
MAX_WORDS = 2**22

# Above this many keys per word, the false positive rate is so high that most rows would pass.
_MAX_KEYS_PER_WORD = 24


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose 64-bit ``key_hash`` may be in ``hashes_df`` and rows where it definitely is not.

    The filter uses one word per key, up to ``MAX_WORDS``. With far more keys than that, filtering is skipped
    and all rows are returned in the first DataFrame. ``hashes_df`` must have a single column. It is counted
    and then read by both outputs, so it should be materialized.
    """
    num_keys = hashes_df.count()
    if num_keys > _MAX_KEYS_PER_WORD * MAX_WORDS:
        return df, df.filter(lit(False))
    word_col = generate_unique_name("word")
    bits_col = generate_unique_name("set_bits")
    num_words = lit(min(num_keys + 1, MAX_WORDS))
    hashes_by_word = hashes_df.toDF("hash").groupBy(
        pmod("hash", num_words).alias(word_col)
    )
    filter_df = broadcast(
        hashes_by_word.agg(bit_or(_bloom_mask(col("hash"))).alias(bits_col))
    )
    all_bits_set = _bloom_mask(key_hash).bitwiseAND(col(bits_col)) == _bloom_mask(
        key_hash
    )
    might_contain = (pmod(key_hash, num_words) == col(word_col)) & all_bits_set
    return df.join(filter_df, might_contain, "left_semi"), df.join(
        filter_df, might_contain, "left_anti"
    )


def _bloom_mask(key_hash: Column) -> Column:
    """Build a mask from four bit positions taken from the middle of the hash.

    ``shiftleft`` uses only the low six bits of the shift amount, so the positions need no masking.
    """
    bit_positions = (
        shiftrightunsigned(key_hash, shift).cast("int") for shift in (33, 39, 45, 51)
    )
    one = lit(1).cast("bigint")
    bits = (call_function("shiftleft", one, position) for position in bit_positions)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
