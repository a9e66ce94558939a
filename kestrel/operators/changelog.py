"""Changelog rendering of an upsert log: inserts, before/after images of updates, deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import previous_value, running_aggregates


def changelog_view(df: DataFrame, *, key: str, order: Sequence[str], bucket: Column,
                   image: Column) -> DataFrame:
    """Render keyed upserts as ``(key, change_seq, op, image)`` rows.

    Per key, in ``order``, each record is compared with the key's current image, which
    is always the previous record's image (a delete leaves none):

    * an image with no current one emits ``+I``;
    * a different image emits ``-U`` with the old image, then ``+U`` with the new;
    * an identical image emits nothing;
    * a delete (null image) with a current one emits ``-D`` with the old image.

    ``change_seq`` numbers a key's emitted rows 1, 2, ... in emission order.  Both the
    previous-image lookup and the numbering are bucketed along the order, so a key
    with very many records is not confined to one task.
    """
    d = df.select(F.col(key), *[F.col(c) for c in order], image.alias("_img"))
    d = previous_value(d, by=[key], order=order, bucket=bucket, value=F.col("_img"), out="_prev")
    cur, prev = F.col("_img"), F.col("_prev")

    def ev(op: str, img: Column) -> Column:
        return F.struct(F.lit(op).alias("op"), img.alias("img"))

    emits = (F.when(cur.isNotNull() & prev.isNull(), F.array(ev("+I", cur)))
              .when(cur.isNotNull() & ~cur.eqNullSafe(prev), F.array(ev("-U", prev), ev("+U", cur)))
              .when(cur.isNull() & prev.isNotNull(), F.array(ev("-D", prev)))
              .otherwise(F.filter(F.array(ev("+I", cur)), lambda e: F.lit(False))))
    d = d.withColumn("_emits", emits).withColumn("_n", F.size("_emits"))
    d = running_aggregates(d, by=[key], order=order, bucket=bucket,
                           measures={"_base": ("sum", F.col("_n"))}, inclusive=False)
    out = d.select(F.col(key), F.coalesce(F.col("_base"), F.lit(0)).alias("_base"),
                   F.posexplode("_emits").alias("_pos", "_e"))
    return out.select(F.col(key), (F.col("_base") + F.col("_pos") + 1).cast("int").alias("change_seq"),
                      F.col("_e.op").alias("op"), F.col("_e.img").alias("image"))
