"""Filter wide rows by key at scan time to avoid shuffling rows that are not needed."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 21
_BITS_PER_KEY = 4


class BloomFilter:
    """A blocked Bloom filter over ``keys`` that is safe to broadcast for any number of keys.

    It is a table of at most ``MAX_WORDS`` 64-bit words, and each key sets a few bits in one word.
    With 15 million keys, the false positive rate is about 3%. With many more, every row passes,
    and the exact join that must follow costs the same as it would without the filter.

    Rows are tested on the columns of ``keys``, or on the given expressions, which must have the
    same types. Null is treated like any other value.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._names = keys.columns
        word_index, mask = _place(*self._names)
        words = keys.groupBy(word_index.alias("_slot")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = F.broadcast(words)

    def candidates(self, df: DataFrame, *key: Column | str) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._join(df, key, "left_semi")

    def others(self, df: DataFrame, *key: Column | str) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: tuple, how: str) -> DataFrame:
        word_index, mask = _place(*(key or self._names))
        might_contain = (self._words["_slot"] == word_index) & (
            self._words["_bits"].bitwiseAND(mask) == mask
        )
        return df.join(self._words, might_contain, how)


def deduplicate_by_key(
    df: DataFrame, key: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Keep one row per ``key``, limited to the keys in ``wanted`` if given.

    Rows with the same key are assumed to be identical. Duplicate and unwanted keys are found using
    the key column alone, and only their rows are shuffled. ``df`` is scanned more than once, so it
    should come directly from a stored table.
    """
    if wanted is not None:
        wanted = wanted.select(key).distinct()
        df = BloomFilter(wanted).candidates(df)
    key_counts = df.groupBy(key).count()
    keys_to_check = key_counts.filter("count > 1")
    if wanted is not None:
        keys_to_check = keys_to_check.union(key_counts.join(wanted, key, "left_anti"))
    bloom_filter = BloomFilter(keys_to_check.select(key))
    deduplicated = bloom_filter.candidates(df).dropDuplicates([key])
    if wanted is not None:
        deduplicated = deduplicated.join(wanted, key, "left_semi")
    return bloom_filter.others(df).unionByName(deduplicated)


def _place(*key: Column | str) -> tuple[Column, Column]:
    """Hash a key to its word index and its bit mask within that word."""
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, 32 + 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return F.pmod(key_hash, F.lit(MAX_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
