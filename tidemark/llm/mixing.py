"""Mix sources to target weights in equal-token blocks.

1. Every source gets a target: its share of the total by weight, at most
   ``max_repeats`` times its size; what that leaves over is shared again.
2. Blocks of equally many tokens go to the sources by highest quotients (target
   over 1, 3, 5, ...: Sainte-Lague).  That gives an integer quota of blocks per
   source.
3. Each source's documents are dealt by hash to as many shards as its size needs.
   Every shard gets an integer quota of blocks, in proportion to the words it holds.
   Rounding is carried on from shard to shard, so these quotas add up to the source's.
4. The documents of a shard lie end to end, in a ring and in a seeded order.  The
   quota takes whole passes over its blocks and, for the rest, neighbouring blocks
   from a seeded one on, so hardly any document is cut.

A shard's size is bounded, also that of a hot source, and a small source has a single
one, so rounding to blocks costs it no more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table, written
from tidemark.operators.sizing import broadcast_if_small

BLOCK_TOKENS = 32
SHARD_TOKENS = 200_000
#: Shards whose words are added up in one task.
SHARDS_TOGETHER = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sizes`` (a row per source with ``source_size`` and ``weight``).

    The targets add up to all sizes, unless the limits leave no room.  Sources
    reach their limit in order of limit over weight; the level at which the
    others stand follows from what those before them have taken.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at", "source")
    rows = (sizes.where("weight > 0")
            .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("taken_before", F.coalesce(
                F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("sharing", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.sum("source_size").over(everything) - F.col("taken_before")) / F.col("sharing")))
    open_level = F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "source", "level"))
    level = F.min(open_level).over(everything)["level"]
    return rows.select("source", F.coalesce(F.least("limit", level * F.col("weight")), F.col("limit")).alias("target"))


def _quotas(claims: DataFrame, max_repeats: float) -> DataFrame:
    """The ``quota`` of blocks for each row of ``claims`` (``source``, ``blocks`` held, ``claim`` in blocks).

    Rounding each claim gives the seats at which the highest quotients stop when
    their number happens to fit.  The few seats too many or too few are the next
    ones in the order of quotients.  They are at most half as many as sources, so
    a source's part in them is at most its share of that number, and two.
    """
    everything = Window.partitionBy()
    rows = (claims.withColumn("seats", F.floor(F.col("claim") + 0.5))
            .withColumn("missing", (F.round(F.sum("claim").over(everything)) - F.sum("seats").over(everything)).cast("int"))
            .withColumn("share", F.try_divide("claim", F.sum("claim").over(everything)))
            .withColumn("turns", F.least(F.abs("missing"), F.ceil(F.col("share") * F.count("*").over(everything)) + 2)))
    step = F.signum("missing").cast("int")
    seat = F.col("seats") + F.when(F.col("missing") > 0, F.col("turn")).otherwise(1 - F.col("turn"))
    quotient = F.col("claim") / (2 * F.col("seat") - 1)
    changes = (rows.where("missing != 0")
               .select("*", F.explode(F.sequence(F.lit(1), F.col("turns").cast("int"))).alias("turn"))
               .withColumn("seat", seat).where((F.col("seat") >= 1) & (F.col("seat") <= F.col("blocks") * max_repeats))
               .withColumn("place", F.row_number().over(Window.orderBy(-F.signum("missing") * quotient, "source")))
               .where(F.col("place") <= F.abs("missing"))
               .groupBy(F.struct("source").alias("key")).agg(F.sum(step).alias("change")))
    return (rows.withColumn("key", F.struct("source")).join(changes, "key", "left")
            .select("source", (F.col("seats") + F.coalesce("change", F.lit(0))).alias("quota")))


def _shard_quotas(shards: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``blocks`` to ``shards`` (``key``, ``shard``, ``words``): each one's part of its source's ``quota``.

    The words before a shard are added up within a bunch of shards and over the bunches, so
    no task sees all shards of a source.
    """
    bunched = written(shards.withColumn("bunch", F.floor(F.col("shard") / SHARDS_TOGETHER)), "mixing_shards")
    before = Window.partitionBy("key").orderBy("bunch").rowsBetween(Window.unboundedPreceding, -1)
    bunches = (bunched.groupBy("key", "bunch").agg(F.sum("words").alias("held"))
               .select("key", "bunch", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before")))
    so_far = Window.partitionBy("key", "bunch").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col("before") + F.sum("words").over(so_far)

    def due(words):
        return F.floor(words * (F.col("quota") / F.col("source_size")) + 0.5)

    return (bunched.join(bunches, ["key", "bunch"]).withColumn("reached", reached).join(sources, "key")
            .select("key", "shard", "words", (due(F.col("reached")) - due(F.col("reached") - F.col("words"))).alias("blocks")))


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: float = 3.0, seed: int = 0,
                block_tokens: int = BLOCK_TOKENS, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Say how much of each of ``docs`` (``doc_id``, ``text``, ``source``) a mix by ``weights`` takes.

    ``weights`` has a row for each ``source`` with its ``weight``.  One row per
    input row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words the
    mix should take from the source) and ``taken`` (words it takes of this
    document, repeats counted; never above ``max_repeats`` times its size).  The
    same rows and ``seed`` give the same mix.

    A null source is a source of its own.  Sources that ``weights`` lacks, or
    gives no positive weight, have target 0.  A null or empty text has size 0.
    Repeated rows each take part, a null ``doc_id`` is an id like others, other
    columns are ignored, and an empty table gives no rows.
    """
    return (_taken(docs, weights, max_repeats, seed, block_tokens, shard_tokens)
            .select("doc_id", "size", "source_size", "target", "taken"))


def _taken(docs: DataFrame, weights: DataFrame, max_repeats: float, seed: int, block_tokens: int = BLOCK_TOKENS,
           shard_tokens: int = SHARD_TOKENS, carried: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``mix_sources``, the seeded ``order`` of the rows and the ``carried`` columns of ``docs``."""
    sized = written(docs.select("doc_id", F.struct(F.col("source").cast("string").alias("source")).alias("key"),
                                word_count("text").alias("size"),
                                F.xxhash64(F.lit(seed), "doc_id", F.col("text").cast("string")).alias("order"), *carried),
                    "mixing_sizes")
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    weighed = weights.select(F.struct(F.col("source").cast("string").alias("source")).alias("key"),
                             F.col("weight").cast("double").alias("weight"))
    sizes = sources.join(weighed, "key").select(F.col("key").alias("source"), "source_size", "weight")
    targets = source_targets(sizes, max_repeats).withColumnRenamed("source", "key")
    claims = (sources.join(targets, "key").where("source_size > 0")
              .select(F.col("key").alias("source"), F.ceil(F.col("source_size") / block_tokens).alias("blocks"),
                      (F.col("target") / block_tokens).alias("claim")))
    quotas = _quotas(claims, max_repeats).withColumnRenamed("source", "key")
    shards = F.greatest(F.lit(1), F.round(F.col("source_size") / shard_tokens)).cast("long")
    sources = broadcast_if_small(written(
        sources.join(targets, "key", "left").join(quotas, "key", "left")
        .select("key", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                F.coalesce("quota", F.lit(0)).alias("quota"), shards.alias("shards")), "mixing_targets"))
    dealt = sized.join(sources, "key").withColumn("shard", F.pmod(F.xxhash64("order"), F.col("shards")))
    parts = _shard_quotas(dealt.groupBy("key", "shard").agg(F.sum("size").alias("words")).where("words > 0"), sources)
    most = F.floor(F.col("words") * F.lit(float(max_repeats)))
    parts = parts.select("key", "shard", "words", F.least(F.col("blocks") * block_tokens, most).alias("part"))

    lane = Window.partitionBy("key", "shard").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (dealt.withColumn("start", F.coalesce(F.sum("size").over(lane), F.lit(0)))
              .join(parts, ["key", "shard"], "left"))
    first = F.pmod(F.xxhash64(F.lit(seed), "shard", "key"), F.ceil(F.col("words") / block_tokens)) * block_tokens
    last = first + F.pmod(F.col("part"), F.col("words"))
    end = F.col("start") + F.col("size")

    def overlap(a, b):
        return F.greatest(F.least(end, b) - F.greatest(F.col("start"), a), F.lit(0))

    run = overlap(first, F.least(last, F.col("words"))) + overlap(F.lit(0), last - F.col("words"))
    taken = F.floor(F.col("part") / F.col("words")) * F.col("size") + run
    return placed.withColumn("taken", F.coalesce(taken, F.lit(0)).cast("long"))


def mixed_documents(docs: DataFrame, weights: DataFrame, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Documents stay whole: one at the edge of its source's run of words is taken
    once more with a seeded chance, the part of it that lies inside.  So a document
    longer than the run enters as often as its share says.  Each row counts for
    itself, also among rows that share a ``doc_id`` or have none.
    """
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "mixing_rows")
    chance = F.pmod(F.xxhash64("order", F.lit("edge")), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(F.col("taken") / F.col("size") + chance).cast("int")
    mix = (_taken(rows, weights, max_repeats, seed, carried=("__row",)).where("taken > 0")
           .select("__row", times.alias("__times")).where("__times > 0"))
    return (rows.join(mix.hint("shuffle_hash"), "__row")
            .withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*docs.columns))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources of ``docs`` by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return (docs.select(F.col("source").cast("string").alias("source")).distinct()
            .select("source", F.get(values, F.pmod(turn, F.lit(len(cycle)))).alias("weight")))


def source_mix_job(spark, source_dir: str) -> DataFrame:
    """A mix of all ``documents`` in which sources weigh 5, 2 and 1 by turns."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return mix_sources(docs, cycled_weights(docs, (5, 2, 1)))
