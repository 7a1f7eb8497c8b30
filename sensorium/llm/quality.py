"""Quality rules for documents, with verdicts on whole hosts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.common import numbered, stored, word_chunks

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 3


def quality_verdicts(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_excess: float = 0.25,
) -> DataFrame:
    """One row per document: ``row, doc_id``, the text's counts, ``base_failed, host_failures, kept``.

    A text fails with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of them in repeated three-word windows; a null text has no words.
    The failure rate of each host is shrunk towards that of all hosts, so that a few bad
    texts do not condemn a small host.  Where it lies more than ``max_host_excess`` above the
    rate of all documents, all documents of the host go.  Null is a host of its own.  ``docs`` must read the same each time, as stored
    tables do; ``row`` is the number that ``numbered`` gives.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counted = stored(text_counts(docs, host).withColumn("base_failed", failed))
    rates = stored(host_failure_rates(counted)).withColumnRenamed("host", "of")
    return counted.join(rates, F.col("host").eqNullSafe(F.col("of")), "left").select(
        "row",
        "doc_id",
        *COUNTS,
        "base_failed",
        "host_failures",
        (~F.col("base_failed") & (F.col("host_failures") - F.col("usual_failures") <= max_host_excess)).alias("kept"),
    )


def host_failure_rates(counted: DataFrame) -> DataFrame:
    """``host, host_failures, usual_failures`` of ``counted (host, base_failed)``.

    They are the failure rate of each host after shrinkage, and that of all documents.

    The beta prior has the mean and the variance of the hosts' own rates, less the variance
    that their sizes alone would give, and weighs as much as one document at least.  Where
    hosts do not differ beyond that, each gets the overall rate.
    """
    hosts = counted.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("double")).alias("bad"))
    mean = F.col("all_bad") / F.col("all_n")
    overall = hosts.agg(
        F.sum("bad").alias("all_bad"),
        F.sum("n").alias("all_n"),
        F.count("*").alias("hosts"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.col("n")).alias("n_squares"),
    ).select(
        mean.alias("mean"),
        # Between-host variance by the method of moments for unequal group sizes.
        (
            (F.col("squares") - F.col("all_n") * mean * mean - (F.col("hosts") - 1) * mean * (1 - mean))
            / F.nullif(F.col("all_n") - F.col("n_squares") / F.col("all_n") - (F.col("hosts") - 1), F.lit(0.0))
        ).alias("variance"),
    )
    row = overall.first()
    mean, variance = row["mean"] or 0.0, row["variance"] or 0.0
    if variance <= 0:
        return hosts.select("host", F.lit(mean).alias("host_failures"), F.lit(mean).alias("usual_failures"))
    strength = max(mean * (1 - mean) / variance - 1, 1.0)
    shrunk = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("host_failures"), F.lit(mean).alias("usual_failures"))


def text_counts(docs: DataFrame, host: str) -> DataFrame:
    """``row, doc_id, host`` and the counts of each text in ``docs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([_counts(t.as_py() or b"") for t in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
            kept = ["row", "doc_id", "host"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, counts.T.copy())], kept + COUNTS)

    texts = numbered(docs.select("doc_id", F.col(host).alias("host"), F.col("text").cast("binary").alias("text")))
    texts = texts.select("row", "doc_id", "host", "text")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(counted, ", ".join([kept, *[f"{c} long" for c in COUNTS]]))


def _counts(text: bytes) -> tuple[int, ...]:
    numbers: dict[bytes, int] = {}
    ids, letters = [], 0
    for words in word_chunks(text):
        ids.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
        joined = np.frombuffer(b"".join(words), np.uint8)
        letters += int(np.count_nonzero((joined & 0xC0) != 0x80))
    ids = np.concatenate(ids) if ids else np.empty(0, np.int64)
    symbols = sum(text.count(bytes([c])) for c in SYMBOLS)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(ids), letters, symbols, len(lines) - len(set(lines)), repeated_words(ids)


def repeated_words(ids: np.ndarray) -> int:
    """How many words of a text, given as numbers, lie in a window that it holds at least twice."""
    if len(ids) <= WINDOW:
        return 0
    window = ids[: len(ids) - WINDOW + 1]
    for i in range(1, WINDOW):
        # Numbering the windows anew at each step keeps the combined keys small and exact.
        _, window = np.unique(window * (ids.max() + 1) + ids[i : len(window) + i], return_inverse=True)
    repeated = np.bincount(window)[window] > 1
    covered = np.zeros(len(ids), bool)
    for i in range(WINDOW):
        covered[i : len(window) + i] |= repeated
    return int(covered.sum())
