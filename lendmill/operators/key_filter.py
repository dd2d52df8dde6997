"""Bloom filtering of rows by a key set that may be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from lendmill.session import checkpoint

WORDS = 1 << 20
BITS_PER_KEY = 3


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's keys, stored as a table of at most ``WORDS`` 64-bit words.

    The table is broadcast regardless of the key count, so filtering needs no shuffle. There are no
    false negatives, and null keys match. The false positive rate is about one in fifteen at ten
    million keys; at a hundred million, most rows pass. Key types must match on both sides.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        bit_masks = (
            f"shiftleft(1L, int(({key_hash} >> {58 - 6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        )
        self._word = expr(f"pmod({key_hash}, {WORDS})")
        self._mask = expr(" | ".join(bit_masks))
        words = df.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )
        self._words = broadcast(checkpoint(words))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self._sifted(df, True)

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return self._sifted(df, False)

    def _sifted(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        might_contain = col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        probed = df.withColumn("_word", self._word).join(self._words, "_word", "left")
        return probed.filter(might_contain == keep_matches).select(*df.columns)
