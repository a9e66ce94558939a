"""Order-dependent operators that stay distributed: running aggregates and "previous
row" lookups per key in arrival order.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends all rows of a key to one task,
and with no key at all it sends the whole table to one task.  Here rows are also cut
into *buckets* along the order (time ranges or offset ranges).  Each bucket is handled
by its own window; what the bucket needs from earlier buckets of its key -- a running
total, minimum, maximum or the last row -- comes from a small table with one row per
(key, bucket), whose own window is bounded by the number of buckets, not by the rows.
That value enters the bucket as a leading "carry" row, so no join is needed.

The bucket expression must never decrease along the order.  Buckets should be narrow
(a minute, or some ten thousand offsets), since one task handles all rows of a bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B, _G = "__ro_b", "__ro_g"

_PARTIAL = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Bucket number of a timestamp for buckets of ``seconds``, aligned to the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def int_bucket(c: Column | str, width: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(width))


def running_aggregates(df: DataFrame, *, by: Sequence[str], order: Sequence[str], bucket: Column,
                       measures: Mapping[str, tuple[str, Column]],
                       inclusive: bool = True) -> DataFrame:
    """Add running aggregates per ``by`` key along ``order``.

    ``measures`` maps an output column to ``(kind, expression)`` with kind ``sum``,
    ``count`` (non-null values), ``min`` or ``max``.  With ``inclusive`` the current row
    counts; otherwise only earlier rows do (an empty frame gives null).  Rows keep all
    their columns.
    """
    cols = list(df.columns)
    ins = {name: f"__ro_in_{name}" for name in measures}
    d = df.withColumn(_B, bucket)
    for name, (kind, expr) in measures.items():
        value = F.when(expr.isNotNull(), F.lit(1)).otherwise(F.lit(0)) if kind == "count" else expr
        d = d.withColumn(ins[name], value)

    totals = d.groupBy(*by, _B).agg(*[_PARTIAL[kind](ins[n]).alias(ins[n])
                                      for n, (kind, _) in measures.items()])
    earlier = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*by, _B, *[_PARTIAL[kind](ins[n]).over(earlier).alias(ins[n])
                                     for n, (kind, _) in measures.items()])
    present = [F.col(c).isNotNull() for c in ins.values()]
    any_present = present[0]
    for p in present[1:]:
        any_present = any_present | p
    carry = carry.where(any_present)

    rows = d.withColumn(_G, F.lit(1)).unionByName(carry.withColumn(_G, F.lit(0)),
                                                  allowMissingColumns=True)
    w = Window.partitionBy(*by, _B).orderBy(_G, *order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    out = rows.select(*cols, _G, *[_PARTIAL[kind](ins[n]).over(frame).alias(n)
                                   for n, (kind, _) in measures.items()])
    return out.where(F.col(_G) == 1).drop(_G)


def previous_value(df: DataFrame, *, by: Sequence[str], order: Sequence[str], bucket: Column,
                   value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key along ``order``, or
    null for a key's first row.  ``value`` may itself be null."""
    cols = list(df.columns)
    wrapped = "__ro_wrap"
    d = df.withColumn(_B, bucket)
    d = d.withColumn(wrapped, F.struct(value.alias("v")))
    last = (d.groupBy(*by, _B)
             .agg(F.max_by(wrapped, F.struct(*[F.col(c) for c in order])).alias(wrapped)))
    carry = (last.withColumn(wrapped, F.lag(wrapped).over(Window.partitionBy(*by).orderBy(_B)))
                 .where(F.col(wrapped).isNotNull()))
    rows = d.withColumn(_G, F.lit(1)).unionByName(carry.withColumn(_G, F.lit(0)),
                                                  allowMissingColumns=True)
    w = Window.partitionBy(*by, _B).orderBy(_G, *order)
    res = rows.select(*cols, _G, F.lag(wrapped).over(w)["v"].alias(out))
    return res.where(F.col(_G) == 1).drop(_G)
