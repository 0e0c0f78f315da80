"""Bounded-memory summaries: distinct counts and samples.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``).  A
  sketch is a small binary value; sketches of disjoint slices merge with
  ``hll_union_agg`` into a sketch of the whole, and duplicates never inflate
  the estimate.
* Samples keep a row when a seeded hash of its key falls below the rate, so
  the same key is in or out everywhere, independently of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the HLL register count; 2^16 registers give about 0.4% standard error.
HLL_LG_K = 16


def distinct_sketch(values: Column, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: HLL sketch of the distinct non-null values."""
    return F.hll_sketch_agg(values, lg_k)


def merged_estimate(sketches: Column) -> Column:
    """Aggregate: estimated distinct count of the union of several sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double")


def approx_distinct(values: Column, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: estimated number of distinct values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k)).cast("double")


def hash_sample(frame: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose ``key`` hashes (with ``seed``) below ``fraction``: each key
    is kept with probability ``fraction``, all its rows together."""
    bits = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1))
    return frame.where(bits.cast("double") < F.lit(fraction * float(1 << 53)))
