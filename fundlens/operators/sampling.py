"""Hash-based, repeatable row selection.

A row's fate depends only on its identifying columns and a seed, so reruns,
reordering, repartitioning and added rows never change it; unlike
``randomSplit`` or ``sample`` it needs no stable input order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1 << 53


def hash_unit(*cols: Column | str, seed: int = 0) -> Column:
    """A uniform number in [0, 1) derived from the columns and the seed."""
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_SCALE)).cast("double") / float(_SCALE)
