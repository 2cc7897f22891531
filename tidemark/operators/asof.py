"""Nearest-in-time (as-of) join that never builds candidate pairs.

For every left row the right row with equal keys and the least absolute time
distance is chosen, in either direction.  Instead of joining all same-key
pairs and ranking them (quadratic in a hot key such as a withheld phone
number), both sides are unioned and ordered by time:

1. Rows are split by key and by a time bucket, so one hot key is spread over
   many tasks.
2. Inside a bucket, a running ``max`` over ascending time carries the latest
   right row at or before each left row, and a running ``min`` over
   descending time carries the earliest right row after it.
3. Buckets without a right row on one side get a single carry row from a tiny
   per-bucket summary (one row per key and bucket), computed with the same
   running windows over buckets.

Work is two sorts inside one shuffle plus a small summary; nothing grows with
the square of a key's size.

A bucket can still be busier than a task should be.  ``busy_time_cuts`` finds such buckets and
cuts them at quantiles of the times observed there; the carries between buckets also
connect the pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timefmt import epoch_micros
from tidemark.operators.sizing import broadcast_if_small
from tidemark.session import run_folder

_MIN_LONG = -(2 ** 63)
_MAX_LONG = 2 ** 63 - 1

KIND_CARRY, KIND_RIGHT, KIND_LEFT = -1, 0, 1

#: Pieces that a busy time bucket is cut into, at most.
PIECES = 256


def _bucket(time: str, bucket_minutes: int) -> Column:
    return F.floor(epoch_micros(F.col(time)) / F.lit(bucket_minutes * 60 * 1_000_000)).cast("long")


def _ms(time: str) -> Column:
    us = epoch_micros(F.col(time))
    return ((us - F.pmod(us, F.lit(1000))) / F.lit(1000)).cast("long")


def busy_time_cuts(times: DataFrame, keys: list[str], time: str, most_rows: float,
                   bucket_minutes: int = 60) -> DataFrame | None:
    """Where to cut the buckets that hold more than ``most_rows`` of ``times``: ``keys``, ``__whole`` and ``__cuts``.

    ``times`` may be a sample of both sides of a join, as cuts only decide which task does what.
    None stands for no busy bucket.  The cuts are written, for every use must see the same ones.
    """
    placed = times.select(*keys, _bucket(time, bucket_minutes).alias("__whole"), _ms(time).alias("__ms")).dropna()
    busy = placed.groupBy(*keys, "__whole").count().where(F.col("count") > most_rows).drop("count")
    if busy.isEmpty():
        return None
    quantiles = [i / PIECES for i in range(1, PIECES)]
    cuts = (placed.join(broadcast_if_small(busy), [*keys, "__whole"]).groupBy(*keys, "__whole")
            .agg(F.array_distinct(F.percentile_approx("__ms", quantiles)).alias("__cuts")))
    path = run_folder(times.sparkSession, "time_cuts")
    cuts.write.parquet(path)
    return times.sparkSession.read.schema(cuts.schema).parquet(path)


def nearest_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
                 right_time: str, right_id: str, payload: list[str],
                 bucket_minutes: int = 60, distance_col: str = "distance_ms",
                 cuts: DataFrame | None = None) -> DataFrame:
    """Attach to each ``left`` row the nearest ``right`` row with equal ``keys``.

    Distance is the absolute difference of the two times in whole milliseconds
    (each time floored to the millisecond).  Ties go to the earlier right time
    (full precision), then to the lower ``right_id``.  Left rows with a NULL key
    or no candidate keep NULL payload and distance.  ``payload`` names right
    columns to carry (``right_time`` and ``right_id`` may be among them); they
    must not clash with left column names.  ``cuts`` come from ``busy_time_cuts`` with the same
    ``keys`` and ``bucket_minutes``.
    """
    left_cols = left.columns
    if cuts is not None:
        cuts = broadcast_if_small(cuts)

    def _placed(df, ts):
        whole = _bucket(ts, bucket_minutes)
        if cuts is None:
            return df.withColumn("__bucket", whole)
        piece = F.size(F.filter(F.coalesce("__cuts", F.array().cast("array<long>")), lambda cut: cut <= F.col("__at")))
        return (df.withColumn("__whole", whole).withColumn("__at", _ms(ts)).join(cuts, [*keys, "__whole"], "left")
                .withColumn("__bucket", F.col("__whole") * PIECES + piece))

    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()

    pay = F.struct(*[F.col(c) for c in payload])
    us_r = epoch_micros(F.col(right_time))
    r = (_placed(right.where(has_keys & F.col(right_time).isNotNull()), right_time)
         .select(*[F.col(k) for k in keys],
                 "__bucket",
                 _ms(right_time).alias("__ms"),
                 F.lit(KIND_RIGHT).alias("__kind"),
                 # Latest-at-or-before order: larger ms wins, then smaller micros and id.
                 F.struct(_ms(right_time).alias("ms"), (-us_r).alias("nus"),
                          (-F.col(right_id)).alias("nid"), pay.alias("p")).alias("__prev"),
                 # Earliest-after order: smaller ms, micros and id win.
                 F.struct(_ms(right_time).alias("ms"), us_r.alias("us"),
                          F.col(right_id).alias("id"), pay.alias("p")).alias("__next")))

    lrow = F.struct(*[F.col(c) for c in left_cols])
    # Rows without a key meet no right row in any bucket, so theirs only spread them.
    l_side = _placed(left, left_time).select(
                         *[F.col(k) for k in keys],
                         F.when(has_keys, F.col("__bucket")).otherwise(F.xxhash64(left_time)).alias("__bucket"),
                         _ms(left_time).alias("__ms"),
                         F.lit(KIND_LEFT).alias("__kind"),
                         lrow.alias("__l"))

    prev_t = r.schema["__prev"].dataType
    next_t = r.schema["__next"].dataType
    l_t = l_side.schema["__l"].dataType

    # Per key and bucket: last and first right rows; buckets holding left rows are kept
    # even without right rows so that they receive carries.
    summary = (
        r.groupBy(*keys, "__bucket")
        .agg(F.max("__prev").alias("__prev"), F.min("__next").alias("__next"),
             F.lit(False).alias("__has_left"))
        .unionByName(l_side.where(has_keys).groupBy(*keys, "__bucket")
                     .agg(F.lit(None).cast(prev_t).alias("__prev"),
                          F.lit(None).cast(next_t).alias("__next"),
                          F.lit(True).alias("__has_left")))
        .groupBy(*keys, "__bucket")
        .agg(F.max("__prev").alias("__prev"), F.min("__next").alias("__next"),
             F.max("__has_left").alias("__has_left")))
    before = Window.partitionBy(*keys).orderBy(F.col("__bucket").asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col("__bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (summary
             .withColumn("__cprev", F.max("__prev").over(before))
             .withColumn("__cnext", F.min("__next").over(after))
             .where(F.col("__has_left") & (F.col("__cprev").isNotNull() | F.col("__cnext").isNotNull()))
             .select(*keys, "__bucket", F.lit(None).cast("long").alias("__ms"),
                     F.lit(KIND_CARRY).alias("__kind"), F.lit(None).cast(l_t).alias("__l"),
                     F.col("__cprev").alias("__prev"), F.col("__cnext").alias("__next")))

    events = (l_side.withColumn("__prev", F.lit(None).cast(prev_t))
              .withColumn("__next", F.lit(None).cast(next_t))
              .unionByName(r.withColumn("__l", F.lit(None).cast(l_t)))
              .unionByName(carry))

    part = Window.partitionBy(*keys, "__bucket")
    asc_key = F.coalesce(F.col("__ms"), F.lit(_MIN_LONG))
    desc_key = F.coalesce(F.col("__ms"), F.lit(_MAX_LONG))
    run_up = part.orderBy(asc_key.asc(), F.col("__kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    run_down = part.orderBy(desc_key.desc(), F.col("__kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (events
              .withColumn("__bp", F.max("__prev").over(run_up))
              .withColumn("__bn", F.min("__next").over(run_down))
              .where(F.col("__kind") == KIND_LEFT))

    d_prev = F.col("__ms") - F.col("__bp.ms")
    d_next = F.col("__bn.ms") - F.col("__ms")
    take_prev = F.col("__bp").isNotNull() & (F.col("__bn").isNull() | (d_prev <= d_next))
    chosen = F.when(take_prev, F.col("__bp.p")).otherwise(F.col("__bn.p"))
    dist = F.when(take_prev, d_prev).otherwise(d_next)
    return ranked.select(
        *[F.col("__l").getField(c).alias(c) for c in left_cols],
        *[chosen.getField(c).alias(c) for c in payload],
        dist.cast("long").alias(distance_col))
