"""Turns a table of documents into token ids for training, stage by stage.

    python corpus_pipeline.py TABLES_DIR OUTPUT_DIR

reads ``TABLES_DIR/documents.parquet``.  Each stage sees all that the one before it kept, as
a stored table, so a lost executor never costs more than the stage at work.

All stages but the last return the columns of their documents, whatever further ones there
are.  Rows are told apart by their place in the table, so null and repeated ids do no harm.
An empty table stays empty.  A null text counts as an empty one, and the quality rules reject
both.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.byte_bpe import decode, encode
from sensorium.llm.common import numbered, stored
from sensorium.llm.exact_copies import exact_copies
from sensorium.llm.mixing import mix_sources
from sensorium.llm.quality import quality_verdicts
from sensorium.llm.queries import default_ranks
from sensorium.llm.simhash import near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _kept(docs, quality_verdicts(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _kept(docs, exact_copies(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return _kept(docs, near_duplicates(docs))


def source_mixing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in the order of the mix, as often as it takes them.

    A pass that ends within a document takes it if it takes at least half of its words.
    """
    sizes, taken = mix_sources(docs)
    whole = taken.join(sizes.select("row", "size"), "row").where("2 * words >= size").select("row", "slot")
    mixed = _whole_rows(docs).join(whole, "row")
    return mixed.repartitionByRange("slot", "row").sortWithinPartitions("slot", "row").select("document.*")


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    ranks = default_ranks()
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids", F.col("text").cast("string").alias("text")
    )


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return _whole_rows(docs).join(verdicts.where("kept"), "row", "left_semi").select("document.*")


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``row, document``: each row of ``docs`` as one value, whose column names cannot clash."""
    return numbered(docs.select(F.struct("*").alias("document")))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("mixing sources", source_mixing),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
