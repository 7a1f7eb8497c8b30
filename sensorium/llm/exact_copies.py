"""Exact duplicates by naming the blocks of each text with integers, pair by pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.common import WHITE, let, likely_in, numbered, stored


def exact_copies(docs: DataFrame, block_bytes: int = 8192) -> DataFrame:
    """One row per document: ``row, doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after removing ASCII white space; a null text counts as
    empty.  Of equal texts the row with the longest original stays, then the smallest
    doc_id (nulls last), then the first row.  ``docs`` must read the same each time, as
    stored tables do; ``row`` is the number that ``numbered`` gives.  Other columns are
    ignored.

    Only texts that share length and hash with another can be equal, so the others are
    groups of one from the start and stay where they are.  The rest are compared as a whole,
    by ``text_names``.
    """
    texts = numbered(docs.select("doc_id", "text")).select(
        "row", "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), _body()
    )
    profile = stored(
        texts.select(
            "row",
            "doc_id",
            "chars",
            F.octet_length("body").alias("size"),
            F.xxhash64("body").alias("hash"),
            F.sha2("body", 256).alias("text_sha256"),
        )
    )
    alike = stored(profile.groupBy("size", "hash").count().where("count > 1").drop("count"))
    open_rows = stored(profile.join(alike, ["size", "hash"], "left_semi").select("row", "size"))
    bodies = likely_in(texts.select("row", "body"), F.xxhash64("body"), alike.select("hash"))
    names = text_names(bodies.join(open_rows.hint("merge"), "row"), block_bytes)
    members = stored(profile.drop("hash", "size").join(names, "row", "left"))
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))
    groups = stored(
        members.where("name is not null")
        .groupBy("size", "name")
        .agg(F.min(order).alias("stays"), F.count("*").alias("group_size"))
    )
    grouped = members.join(groups, ["size", "name"]).select(
        "row", "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("stays.row") == F.col("row")).alias("kept"), "text_sha256",
    )
    alone = members.where("name is null").select(
        "row", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    return grouped.unionByName(alone)


def _body():
    return F.regexp_replace(F.coalesce("text", F.lit("")), WHITE + "+", "").alias("body")


def text_names(texts: DataFrame, block_bytes: int) -> DataFrame:
    """``row, size, name`` for ``texts (row, size, body)``: texts are equal exactly when size and name are.

    Texts are cut into blocks of ``block_bytes``, and equal blocks get the same integer.
    Neighbouring integers are then named as pairs, which halves their number, until one is
    left for each text.  Names follow from comparing contents, so different texts never
    share one.
    """
    last = F.greatest(F.ceil(F.col("size") / block_bytes), F.lit(1)) - 1
    blocks = let(
        F.col("body").cast("binary"),
        lambda body: F.transform(
            F.sequence(F.lit(0).cast("long"), last),
            lambda at: F.struct(
                at.alias("at"),
                F.substring(body, (at * block_bytes + 1).cast("int"), F.lit(block_bytes)).alias("part"),
            ),
        ),
    )
    items = stored(texts.select("row", "size", F.inline(blocks)))
    longest, covered, done = items.agg(F.max("size")).first()[0] or 0, block_bytes, []
    while True:
        items = _named(items)
        done.append(items.where(F.col("size") <= covered).select("row", "size", "name"))
        if covered >= longest:
            break
        pair = [F.coalesce(F.max(F.when(F.col("at") % 2 == side, F.col("name"))), F.lit(-1)) for side in (0, 1)]
        items = stored(
            items.where(F.col("size") > covered)
            .groupBy("row", "size", F.shiftright("at", 1).alias("at"))
            .agg(F.array(*pair).alias("part"))
        )
        covered *= 2
    names = done[0]
    for more in done[1:]:
        names = names.unionByName(more)
    return names


def _named(items: DataFrame) -> DataFrame:
    """``items`` with ``part`` replaced by an integer ``name``, the same for equal parts only."""
    distinct = items.select("part").distinct().sortWithinPartitions("part")
    names = stored(distinct.withColumn("name", F.monotonically_increasing_id()))
    return stored(items.join(names, "part").drop("part"))
