"""Mixing of sources to target weights by a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.common import WORD, numbered, stored

# Widths of the two-step running numbers: neither step sees more rows of a source at once.
SLOTS_A_CHUNK = 1 << 16
DOCS_A_BUCKET = 1 << 14
BINS = 1024
# Slots are numbered below 2**40.
SLOT_BITS = 40


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 8192,
) -> tuple[DataFrame, DataFrame]:
    """How a training mix of ``share`` times all words takes its words from ``docs``.

    Returns ``sizes (row, doc_id, source, size, source_size, target)`` with one row per
    document and ``taken (row, pass, slot, words)``: the words that each pass over a source
    takes from a document and the slot of the mix where it begins.  Words are runs without
    ASCII white space; a null or empty text has none and is never taken.  Null is a source
    of its own.  ``docs`` must read the same each time, as stored tables do; ``row`` is the
    number that ``numbered`` gives.  Other columns are ignored.

    The slots' van der Corput points fall into the cumulative target shares, so each source
    comes up at even distances.  Its k-th slot takes the k-th of equal blocks of its words,
    read in shuffled order of documents and from the start again when they run out.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(numbered(docs.select("doc_id", "source", "text")).select("row", "doc_id", "source", words.alias("size")))
    goals = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), weights, share, most))
    slots = stored(schedule(goals, block_words))
    turns = slots.groupBy("nth").agg(F.count("*").alias("turns"))
    plan = stored(goals.join(turns, "nth", "left"))
    placed = stored(
        sizes.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    )
    return placed.select("row", "doc_id", "source", "size", "source_size", "target"), _taken(placed, slots)


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``sources`` numbered as ``nth`` with the words to take from each as ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn.  No target exceeds
    ``most`` times its source; the rest goes to the others by weight.  In order of the level
    at which sources are full, the level that remains for the others rises until the first
    source that it does not fill, so the right one is the highest.  The windows see one row
    per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "nth")
    total = F.sum("source_size").over(Window.partitionBy()) * share
    full = F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1))
    others = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("nth", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(cycle, F.col("nth") % len(weights)))
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("level", (total - F.coalesce(full, F.lit(0.0))) / others)
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "nth", "source_size", "docs", "target")
    )


def schedule(goals: DataFrame, block_words: int) -> DataFrame:
    """``nth, turn, slot``: the sources in the order of the mix, each with a running number.

    A source that is so small that no point meets its share gets one slot at the end.
    """
    spark = goals.sparkSession
    words = goals.agg(F.sum("target")).first()[0] or 0.0
    n_slots = int(words // block_words) + 1 if words else 0
    up_to = F.sum("target").over(Window.orderBy("nth")) / F.sum("target").over(Window.partitionBy())
    shares = (
        goals.where("target > 0")
        .select("nth", up_to.alias("high"))
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("nth")), F.lit(0.0)))
        .withColumn("bin", F.explode(F.sequence(F.floor(F.col("low") * BINS), F.floor(F.col("high") * BINS))))
    )
    mirrored = F.conv(F.reverse(F.lpad(F.bin("slot"), SLOT_BITS, "0")), 2, 10).cast("double")
    points = spark.range(n_slots).withColumnRenamed("id", "slot").withColumn("point", mirrored / 2.0**SLOT_BITS)
    met = (
        points.withColumn("bin", F.floor(F.col("point") * BINS))
        .join(stored(shares), "bin")
        .where("point >= low and point < high")
        .select("nth", "slot", F.floor(F.col("slot") / SLOTS_A_CHUNK).alias("chunk"))
    )
    before = F.sum("count").over(Window.partitionBy("nth").orderBy("chunk")) - F.col("count")
    chunks = met.groupBy("nth", "chunk").count().select("nth", "chunk", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("nth", "chunk").orderBy("slot")) - 1
    ranked = stored(
        met.withColumn("within", within)
        .join(chunks, ["nth", "chunk"])
        .select("nth", (F.col("before") + F.col("within")).alias("turn"), "slot")
    )
    missed = goals.where("target > 0").join(ranked.select("nth").distinct(), "nth", "left_anti")
    return ranked.unionByName(
        missed.select("nth", F.lit(0).cast("long").alias("turn"), (F.col("nth") + n_slots).cast("long").alias("slot"))
    )


def _taken(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """Joins the words of each document with the blocks they lie in and their slots."""
    buckets = placed.count() // DOCS_A_BUCKET + 1
    mixed = F.xxhash64(F.lit("mix"), "doc_id")
    docs = placed.where("size > 0 and turns > 0").select(
        "row", "size", "source_size", "turns", "nth", F.round("target").cast("long").alias("goal"),
        mixed.alias("order"), F.pmod(mixed, F.lit(buckets)).alias("bucket"),
    )
    total = F.sum("words").over(Window.partitionBy("nth").orderBy("bucket")) - F.col("words")
    before = stored(docs.groupBy("nth", "bucket").agg(F.sum("size").alias("words")).select("nth", "bucket", total.alias("before")))
    within = F.sum("size").over(Window.partitionBy("nth", "bucket").orderBy("order", "size", "row").rowsBetween(Window.unboundedPreceding, 0))
    block = F.col("goal") / F.col("turns")
    read = (
        docs.withColumn("within", within - F.col("size"))
        .join(before, ["nth", "bucket"])
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor((F.col("goal") - 1) / F.col("source_size")).cast("int"))))
        .withColumn("start", F.col("before") + F.col("within") + F.col("pass") * F.col("source_size"))
        .where("start < goal")
        .withColumn("end", F.least(F.col("start") + F.col("size"), "goal"))
        .withColumn(
            "turn",
            F.explode(
                F.sequence(
                    F.greatest(F.floor(F.col("start") / block) - 1, F.lit(0)),
                    F.least(F.floor(F.col("end") / block) + 1, F.col("turns") - 1),
                )
            ),
        )
        .withColumn("words", F.least("end", F.round((F.col("turn") + 1) * block).cast("long")) - F.greatest("start", F.round(F.col("turn") * block).cast("long")))
        .where("words > 0")
    )
    return read.join(slots, ["nth", "turn"]).groupBy("row", "pass").agg(F.min("slot").alias("slot"), F.sum("words").alias("words"))
