"""Price statistics that weigh or summarise a symbol's whole history."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwire.config import materialize
from tickwire.functions.columns import floor_time
from tickwire.operators.sequence import DEFAULT_CHUNK_ROWS, positions, previous_value, time_chunk

# The functions below run in executor Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decayed_sum(df: DataFrame, group: str, position: str, value: Column, decay: float, out: str) -> DataFrame:
    """Add ``out``: the row's ``value`` plus ``decay`` times ``out`` of the row before it in the group.

    ``position`` numbers the rows of a group from 0. A chunk of rows maps
    what came before it to ``decay ** rows`` times that plus a constant of
    its own; these maps, one for each chunk, are applied one after another to
    find where each chunk starts. Chunks are so short that ``decay ** -rows``
    stays a number.
    """
    rows = 1 if decay <= 0 else min(DEFAULT_CHUNK_ROWS, max(1, int(230 / -math.log(decay)))) if decay < 1 else DEFAULT_CHUNK_ROWS
    keys = [group, "_chunk"]
    power = F.pow(F.lit(float(decay)), F.col(position) % rows)
    sofar = F.sum(F.col("_v") / power).over(Window.partitionBy(*keys).orderBy(position).rowsBetween(Window.unboundedPreceding, 0))
    within = (df.withColumns({"_chunk": F.floor(F.col(position) / rows).cast("long"), "_v": value})
              .withColumn("_within", sofar * power))
    maps = within.groupBy(*keys).agg(F.max_by("_within", position).alias("constant"))
    factor = decay ** rows

    def start(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks, before, total = chunks.sort_values("_chunk"), [], 0.0
        for constant in chunks["constant"]:
            before.append(total)
            total = factor * total + constant
        return chunks[keys].assign(_before=before)

    types = dict(df.dtypes)
    starts = maps.groupBy(group).applyInPandas(start, f"{group} {types[group]}, _chunk long, _before double")
    return (within.join(starts, keys, "left").withColumn(out, F.col("_within") + F.col("_before") * power * decay)
            .drop("_chunk", "_v", "_within", "_before"))


def price_volatility(bars: DataFrame, decay: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility of each symbol's minute bars, from the log returns of their closes.

    The variance starts with the first squared return; after that each return
    enters with a weight of ``1 - decay``. Bars whose close isn't above 0 are left out.
    """
    chunk = time_chunk("minute", 3600 * 24 * 64)
    closes = materialize(bars.where("close > 0").select("symbol_id", "minute", "close"))
    returns = previous_value(closes, ["symbol_id"], ["minute"], F.col("close"), "before", chunk).where("before is not null")
    returns = materialize(returns.select("symbol_id", "minute", F.log(F.col("close") / F.col("before")).alias("log_return")))
    numbered = materialize(positions(returns, ["symbol_id"], ["minute"], "place", chunk))
    weight = F.when(F.col("place") == 0, F.lit(1.0)).otherwise(F.lit(1.0 - decay))
    variance = decayed_sum(numbered, "symbol_id", "place", weight * F.col("log_return") * F.col("log_return"), decay, "variance")
    return variance.select("symbol_id", "minute", "log_return", F.sqrt("variance").alias("volatility"))


def spread_sketches(quotes: DataFrame, k: int = 400) -> DataFrame:
    """One mergeable quantile sketch (KLL) of the quoted spread for each symbol and minute, of bounded size."""
    return (quotes.groupBy("symbol_id", floor_time(F.col("instant"), 60).alias("minute"))
            .agg(F.kll_sketch_agg_double(F.col("ask") - F.col("bid"), k).alias("sketch")))


def spread_quantiles(sketches: DataFrame, *period: Column, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Count and quantiles of the spread per symbol and ``period``, from stored sketches alone.

    ``period`` is any expression of ``minute``: without one, each symbol's whole history is summed up.
    """
    merged = sketches.groupBy("symbol_id", *period).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(*[c for c in merged.columns if c != "sketch"], F.kll_sketch_get_n_double("sketch").alias("quotes"),
                         *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in quantiles))
