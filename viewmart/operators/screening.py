"""A Bloom filter for pre-filtering rows against a large key set without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from viewmart.workspace import materialize

# A key's hash selects one of 2 ** 19 words and four of that word's 64 bits.
_WORD = f"(_hash & {2**19 - 1})"
_BIT_MASK_SQL = (
    "("
    + " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in (24, 30, 36, 42)
    )
    + ")"
)


def _with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.withColumn("_hash", xxhash64(*(col(name).cast("string") for name in key)))


class KeyBloomFilter:
    """A Bloom filter over the rows of ``keys``. Its size is bounded, so it can be broadcast even when ``keys`` cannot.

    There are no false negatives, but false positives occur and become more frequent beyond a few million keys, so
    candidate matches still need an exact join. Null is treated as a regular key value.
    """

    def __init__(self, keys: DataFrame):
        keys_by_word = _with_key_hash(keys, keys.columns).groupBy(
            expr(f"{_WORD} AS _word")
        )
        self._words = materialize(
            keys_by_word.agg(expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
        )

    def flagged(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add a boolean ``suspect`` column indicating whether each row's ``key`` might be in the key set."""
        joined = _with_key_hash(df, key).join(
            broadcast(self._words), expr(f"{_WORD} = _word"), "left"
        )
        return joined.select(
            *df.columns,
            expr(
                f"(coalesce(_bits, 0) & {_BIT_MASK_SQL}) = {_BIT_MASK_SQL} AS suspect"
            ),
        )

    def suspects(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return rows whose key might be in the key set."""
        return self.flagged(df, key).filter("suspect").drop("suspect")

    def cleared(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return rows whose key is definitely not in the key set."""
        return self.flagged(df, key).filter("NOT suspect").drop("suspect")
