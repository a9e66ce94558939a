"""As-of (temporal) join: each fact takes the newest version of its key at its time.

Spark has no as-of join in the DataFrame API, and a range join on ``version_ts <=
fact_ts`` would pair every fact with every older version of its key.  Instead facts and
versions are unioned and sorted together, and each fact takes the last version seen
before it (``last(..., ignorenulls)`` over a running frame).  One shuffle, no fan-out.

Skew: a busy key can hold a large share of all facts.  Rows are therefore partitioned
by ``(key, time bucket)`` rather than by key alone, so one key's rows spread over as many
tasks as it has buckets.  The version current at the start of a bucket is found from a
small per-(key, bucket) table -- the last version of each bucket and the buckets that
hold facts -- with a window per key whose size is bounded by the number of buckets, not
by the number of rows.  It enters each bucket as a leading "carry" row.  Facts with a
null key can match nothing; they are spread by a hash of their identity instead of
piling into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60
NULL_KEY_SPREAD = 4096

_K, _B, _T, _G, _S, _H = "__aj_k", "__aj_b", "__aj_t", "__aj_g", "__aj_s", "__aj_h"
_V, _CUR, _LAST, _ISF = "__aj_v", "__aj_cur", "__aj_last", "__aj_isfact"


def time_bucket(ts_col, bucket_seconds: int):
    return F.floor(F.unix_micros(ts_col) / F.lit(bucket_seconds * 1_000_000))


def asof_join(facts: DataFrame, versions: DataFrame, *, fact_key: str, fact_time: str,
              version_key: str, version_time: str, version_tiebreak: Sequence[str],
              values: Sequence[str], fact_tiebreak: Sequence[str] = (),
              drop_fact_copies: bool = False,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
              fact_source: DataFrame | None = None) -> DataFrame:
    """Left as-of join of ``facts`` with ``versions``.

    A fact takes the version with the same key and the greatest ``(version_time,
    *version_tiebreak)`` whose ``version_time <= fact_time``; a version applies from its
    own time on.  The version is taken whole: its ``values`` columns are added to the
    fact, null when there is no such version.  A delete is a version whose values are
    all null.  Every fact is kept, once.

    ``drop_fact_copies`` drops facts equal in ``fact_tiebreak`` (rows landed twice),
    which sort next to each other here, so no separate shuffle is needed for it.

    ``fact_source`` may name a cheaper DataFrame holding all ``(fact_key, fact_time)``
    pairs of ``facts``, and maybe others -- typically the raw input that ``facts`` is
    derived from -- so the set of (key, bucket) pairs is read from it instead of
    recomputing ``facts``.
    """
    fact_cols = list(facts.columns)
    vt = [f"__aj_vt{i}" for i in range(len(version_tiebreak))]
    ft = [f"__aj_ft{i}" for i in range(len(fact_tiebreak))]

    f = facts.select(
        *fact_cols,
        F.col(fact_key).alias(_K), F.col(fact_time).alias(_T),
        *[F.col(c).alias(n) for c, n in zip(fact_tiebreak, ft)],
    ).withColumn(_B, time_bucket(F.col(_T), bucket_seconds))
    spread = (F.pmod(F.xxhash64(*[F.col(c) for c in (ft or [_T])]), F.lit(NULL_KEY_SPREAD))
              if ft or fact_cols else F.lit(0))
    f = f.withColumn(_H, F.when(F.col(_K).isNull(), spread).otherwise(F.lit(0)))

    v = versions.select(
        F.col(version_key).alias(_K), F.col(version_time).alias(_T),
        *[F.col(c).alias(n) for c, n in zip(version_tiebreak, vt)],
        F.struct(*[F.col(c) for c in values]).alias(_V),
    ).where(F.col(_K).isNotNull() & F.col(_T).isNotNull())
    v = v.withColumn(_B, time_bucket(F.col(_T), bucket_seconds))

    src = fact_source if fact_source is not None else facts
    src_kb = (src.select(F.col(fact_key).alias(_K), F.col(fact_time).alias(_T))
                 .where(F.col(_K).isNotNull())
                 .withColumn(_B, time_bucket(F.col(_T), bucket_seconds)))

    # The last version of each (key, bucket), then for every bucket holding facts the
    # last version of the key's earlier buckets.
    v_last = (v.groupBy(_K, _B)
                .agg(F.max_by(_V, F.struct(_T, *vt)).alias(_LAST))
                .withColumn(_ISF, F.lit(0)))
    vstruct = v.schema[_V].dataType
    f_buckets = (src_kb.select(_K, _B).distinct()
                  .withColumn(_LAST, F.lit(None).cast(vstruct)).withColumn(_ISF, F.lit(1)))
    per_key = (Window.partitionBy(_K).orderBy(F.col(_B), F.col(_ISF).desc())
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (f_buckets.unionByName(v_last)
             .withColumn(_V, F.last(_LAST, ignorenulls=True).over(per_key))
             .where((F.col(_ISF) == 1) & F.col(_V).isNotNull())
             .select(_K, _B, _V))

    fact_rows = f.withColumn(_G, F.lit(1)).withColumn(_S, F.lit(1))
    version_rows = v.withColumn(_G, F.lit(1)).withColumn(_S, F.lit(0)).withColumn(_H, F.lit(0))
    carry_rows = (carry.withColumn(_G, F.lit(0)).withColumn(_S, F.lit(0)).withColumn(_H, F.lit(0)))
    rows = (fact_rows.unionByName(version_rows, allowMissingColumns=True)
                     .unionByName(carry_rows, allowMissingColumns=True))

    w = Window.partitionBy(_K, _B, _H).orderBy(_G, _T, _S, *ft, *vt)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.withColumn(_CUR, F.last(_V, ignorenulls=True).over(running))
    keep = F.col(_S) == 1
    if drop_fact_copies and ft:
        ident = F.struct(*[F.col(c) for c in ft])
        copy = F.lag(ident).over(w).eqNullSafe(ident) & F.coalesce(F.lag(_S).over(w) == 1, F.lit(False))
        out = out.withColumn("__aj_copy", copy)
        keep = keep & ~F.col("__aj_copy")
    out = out.where(keep)
    return out.select(*fact_cols, *[F.col(_CUR)[c].alias(c) for c in values])
