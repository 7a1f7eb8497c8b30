"""Each corpus operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm import (
    byte_bpe,
    exact_copies,
    hard_negatives,
    licenses,
    line_dedup,
    mixing,
    personal_data,
    quality,
    simhash,
    source_divergence,
    toxicity,
    web_archive,
)
from sensorium.operators.materialize import ensure_checkpoint_dir


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes, taken = mixing.mix_sources(documents(spark, tables))
    words = taken.groupBy("row").agg(F.sum("words").alias("words"))
    return sizes.join(words, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).cast("long").alias("taken"), "source"
    )


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of each document and the component of its near copies."""
    return simhash.near_duplicates(documents(spark, tables)).select("doc_id", "fingerprint", "component_id", "kept")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that documents state, and where."""
    return licenses.scan_licenses(documents(spark, tables)).drop("row")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the lines that repeat an earlier one's words, or nearly so."""
    return line_dedup.without_repeated_lines(documents(spark, tables)).drop("row")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that are likely toxic, by a chain from low quality to toxicity.

    A probability of 0.3 suffices, since a missed document costs more than a false alarm.
    """
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    found = toxicity.classify(documents(spark, tables), labels, ["low_quality", "toxic"])
    return found.where("toxic >= 0.3").select("doc_id", F.col("low_quality").alias("p_low_quality"), F.col("toxic").alias("p_toxic"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document names e-mail and network addresses, cards and phones."""
    found = personal_data.find_personal_data(documents(spark, tables))
    return found.withColumn("base_sha256", F.sha2("base", 256)).drop("row", "base")


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the one that stays."""
    return exact_copies.exact_copies(documents(spark, tables)).drop("row")


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """The counts behind the quality rules and the verdict on each document."""
    return quality.quality_verdicts(documents(spark, tables)).drop("row")


def default_ranks() -> bytes:
    """The rank file ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = default_ranks()
    return byte_bpe.decode(byte_bpe.encode(documents(spark, tables), ranks), ranks).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages written to web archives and read back as a capture history in URL order.

    Pages have no capture time; their ids number them in the order of the crawl.
    """
    pages = spark.read.parquet(f"{tables}/pages.parquet").withColumn("captured_at", F.timestamp_seconds("page_id"))
    folder = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    web_archive.write_archives(pages, folder)
    return web_archive.merge_index(web_archive.read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def address_rules(spark: SparkSession) -> DataFrame:
    """Which hosts, and which of their paths, a corpus may take pages from."""
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the word use of each source lies from others of its language, and in which terms."""
    return source_divergence.source_divergence(documents(spark, tables))


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector, for training on close vectors of other labels.

    Components count in steps of 1/256.  Every seventh label is moved on by one, which gives
    the groups some wrong members.
    """
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    whole = rows.where("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = whole.select(F.col("vec_id").alias("id"), label.cast("long").alias("label"), steps.alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("id") % 100 == 0)
