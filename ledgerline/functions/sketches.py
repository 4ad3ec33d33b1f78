"""Distinct-count sketches.

Spark's ``hll_sketch_agg`` builds an Apache DataSketches HLL sketch per group.
It is mergeable, so partial sketches are built map-side and only sketches
cross the shuffle, whatever the skew. Small groups stay in the sketch's list
and set modes, where the count is practically exact; large groups switch to
HLL registers with a relative standard error of about 1.04 / sqrt(2^lg_k)
(0.8% at lg_k = 14).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_LG_K = 14


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("long")
