"""Joining a large message side with a small dimension table.

``join_dimension`` broadcasts the small side only after counting it, and
falls back to a salted shuffle join when it is larger than the bound, so
that a hot key on the large side (every heartbeat has the same type) is
spread over ``salt`` tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def join_dimension(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, salt: int = 32,
                   salt_from: Sequence[str] | None = None) -> DataFrame:
    """Join ``big`` with ``small`` on equal ``on`` columns.

    ``salt_from`` names columns of ``big`` that spread its rows (for example
    the record position); they feed the salt when the shuffle path is taken.
    """
    on = list(on)
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        return big.join(small, on, how)
    spread = [F.col(c) for c in (salt_from or big.columns)]
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salt)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
