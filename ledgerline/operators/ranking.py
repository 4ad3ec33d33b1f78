"""Dense ranking and top-k with ties.

A dense rank depends only on the distinct values of its partition: a row's
rank is one plus the number of distinct larger values. So ranks are computed
on the distinct (partition, value) pairs, which partial aggregation shrinks
map-side to at most one row per pair per task, and joined back to the rows on
null-safe keys. The rows themselves are never shuffled by partition, so a hot
group (one department holding a large share of staff, one city holding a
large share of trips) is no bigger in any task than its distinct values. The
small rank table is broadcast when its measured size allows; otherwise the
join shuffles on (partition, value), which spreads a hot group over its
values.

For top-k the pairs are filtered to rank <= k before the join; the window
over pairs still gets Spark's ``WindowGroupLimit`` on both sides of its
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked_values(df: DataFrame, partition_by: list[str], order_by: str, rank_col: str) -> DataFrame:
    values = df.select(*partition_by, order_by).distinct()
    window = Window.partitionBy(*partition_by).orderBy(F.col(order_by).desc_nulls_last())
    return values.withColumn(rank_col, F.dense_rank().over(window).cast("long"))


def _attach(df: DataFrame, ranked: DataFrame, partition_by: list[str], order_by: str,
            rank_col: str) -> DataFrame:
    keys = [*partition_by, order_by]
    renamed = ranked.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(keys)], rank_col)
    cond = [df[c].eqNullSafe(renamed[f"__k{i}"]) for i, c in enumerate(keys)]
    return df.join(renamed, cond, "inner").drop(*[f"__k{i}" for i in range(len(keys))])


def dense_rank_desc(df: DataFrame, partition_by: list[str], order_by: str, rank_col: str = "rank",
                    values: DataFrame | None = None) -> DataFrame:
    """Add a gapless descending rank of ``order_by`` within each partition.

    NULLs rank after every value; equal values share a rank. Partition and
    order columns are column names of ``df``. ``values`` may give all of their
    combinations (repeats allowed) where ``df`` is costly to compute twice.
    """
    ranked = _ranked_values(df if values is None else values, partition_by, order_by, rank_col)
    return _attach(df, ranked, partition_by, order_by, rank_col)


def top_k_with_ties(df: DataFrame, partition_by: list[str], order_by: str, k: int,
                    rank_col: str = "rank", values: DataFrame | None = None) -> DataFrame:
    """Rows holding one of the ``k`` highest distinct values of their partition.

    ``values`` is as for ``dense_rank_desc``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    values = df if values is None else values
    ranked = _ranked_values(values, partition_by, order_by, rank_col).where(F.col(rank_col) <= k)
    return _attach(df, ranked, partition_by, order_by, rank_col)

