"""Repeatable pseudo-random values computed from row keys.

``rand(seed)`` depends on how rows fall into partitions; a hash of the row's
own key does not, so samples and generated data are the same for any
partitioning of the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def uniform(seed: int, *keys: Column | str, tag: int = 0) -> Column:
    """A double in [0, 1) determined by ``seed``, ``tag`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(tag)), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def bounded_int(seed: int, lo: int, hi: int, *keys: Column | str, tag: int = 0) -> Column:
    """An integer in lo..hi (inclusive), uniform over the hash of the keys."""
    span = hi - lo + 1
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(tag)), *cols)
    return (F.pmod(h, F.lit(span)) + F.lit(lo)).cast("long")


def lowercase_text(seed: int, min_len: int, max_len: int, *keys: Column | str,
                   tag: int = 0) -> Column:
    """A string of min_len..max_len letters a-z, one hash per character."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    length = bounded_int(seed, min_len, max_len, *cols, tag=tag)
    positions = F.sequence(F.lit(1), length.cast("int"))
    letters = F.transform(
        positions,
        lambda p: F.char(F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(int(tag) + 1), p, *cols),
                                F.lit(26)) + F.lit(97)))
    return F.array_join(letters, "")
