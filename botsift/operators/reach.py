"""Exact reach aggregates: rows, distinct visitor-months and distinct visitors.

A visitor-month is a distinct non-NULL ``(visitor_id, month_start)`` pair.
Rows with a NULL visitor count as rows only.

Several distinct counts in one ``agg`` make Spark copy every input row once
per distinct expression (an ``Expand``) before the shuffle. Instead,
:func:`reach` aggregates in three narrowing steps::

    (keys, visitor, month)  ->  (keys, visitor)  ->  (keys)

Each step is a plain hash aggregate with a map-side partial aggregate, so a
visitor that owns a large share of all rows is collapsed to one row per
month in every task before anything is shuffled, and no step ever gathers a
group's raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCES = ("decisions", "events")


def source_segments(sources=SOURCES) -> dict[str, Column]:
    return {s: F.col("source") == s for s in sources}


def reach(df: DataFrame, keys, segments: dict[str, Column] | None = None,
          span: bool = True, weight: str | None = None) -> DataFrame:
    """Per group of ``keys``: rows, visitor_months, visitors, and per segment.

    ``segments`` maps a name to a boolean column; for each name the result
    has ``rows_<name>``, ``vm_<name>`` and ``visitors_<name>`` restricted to
    rows where the condition holds. ``span`` adds ``first_seen`` and
    ``last_seen`` (min and max ``ts``). ``weight`` names a column holding
    the number of rows each input row stands for (for pre-aggregated input,
    with ``first_seen``/``last_seen`` columns in place of ``ts``).
    """
    keys = list(keys)
    segments = segments or {}
    seg_names = list(segments)
    n = F.col(weight) if weight else F.lit(1)
    lo = F.col("first_seen") if weight else F.col("ts")
    hi = F.col("last_seen") if weight else F.col("ts")

    vm_keys = keys + [k for k in ("visitor_id", "month_start") if k not in keys]
    v_keys = keys + (["visitor_id"] if "visitor_id" not in keys else [])

    aggs1 = [F.sum(n).alias("rows")]
    aggs1 += [F.sum(F.when(cond, n).otherwise(0)).alias(f"rows_{s}") for s, cond in segments.items()]
    if span:
        aggs1 += [F.min(lo).alias("first_seen"), F.max(hi).alias("last_seen")]
    step1 = df.groupBy(*vm_keys).agg(*aggs1)

    aggs2 = [F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("vm")]
    for s in seg_names:
        aggs2 += [F.sum(f"rows_{s}").alias(f"rows_{s}"), F.count_if(F.col(f"rows_{s}") > 0).alias(f"vm_{s}")]
    if span:
        aggs2 += [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    step2 = step1.groupBy(*v_keys).agg(*aggs2)

    known = F.col("visitor_id").isNotNull()
    aggs3 = [
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(known, F.col("vm"))), F.lit(0)).cast("bigint").alias("visitor_months"),
        F.count("visitor_id").alias("visitors"),
    ]
    for s in seg_names:
        aggs3 += [
            F.sum(f"rows_{s}").cast("bigint").alias(f"rows_{s}"),
            F.coalesce(F.sum(F.when(known, F.col(f"vm_{s}"))), F.lit(0)).cast("bigint").alias(f"vm_{s}"),
            F.count_if(known & (F.col(f"vm_{s}") > 0)).alias(f"visitors_{s}"),
        ]
    if span:
        aggs3 += [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    if keys:
        out = step2.groupBy(*keys).agg(*aggs3)
    else:
        out = step2.agg(*aggs3)
    return out.withColumn("rows", F.col("rows").cast("bigint"))


def distinct_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct ``(key, value)`` pairs, partially aggregated before the shuffle."""
    return df.select(key, value).distinct()


def smallest_values(distinct: DataFrame, key: str, value: str, n: int = 3) -> DataFrame:
    """The ``n`` smallest values per key, as rows ``(key, value)``.

    A ``row_number`` filter becomes a window group limit, which keeps at
    most ``n`` rows per key in every task before the shuffle, so a key with
    millions of distinct values sends only ``n`` per task.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).asc())
    return (distinct.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= n).drop("_rank"))


def sample_values(df: DataFrame, key: str, value: str, n: int = 3, sep: str = " | ",
                  alias: str = "sample") -> DataFrame:
    """Per key, the ``n`` smallest distinct values joined by ``sep``.

    The collected list holds at most ``n`` values per key.
    """
    top = smallest_values(distinct_values(df, key, value), key, value, n)
    return top.groupBy(key).agg(F.array_join(F.array_sort(F.collect_list(value)), sep).alias(alias))


def activity_span(traffic: DataFrame, key: str = "ua") -> DataFrame:
    """Row count and first and last sighting per value of ``key``."""
    return traffic.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def top_per_group(df: DataFrame, key: str, order, k: int) -> DataFrame:
    """First ``k`` rows per ``key`` in ``order``; the rank is not returned."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")
