"""The stages of the corpus pipeline on odd rows, and with files split otherwise from scan to scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorium.llm import exact_copies, line_dedup, quality
from tests.llm.conftest import odd_rows, prose, store


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Odd rows with further columns, some named like those that the stages use."""
    path = str(tmp_path_factory.mktemp("corpus") / "table")
    table = spark.createDataFrame([r for r in odd_rows() if r[0] != 9], "doc_id long, source string, text string")
    names = ["slot", "corpus_row", "row", "document", "kept", "size"]
    table.selectExpr("*", *[f"concat('{n}', coalesce(doc_id, -1)) AS {n}" for n in names]).write.parquet(path)
    return spark.read.parquet(path)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("nth", range(4))
def test_stages_return_rows_as_they_are(spark, corpus, nth):
    name, stage = corpus_pipeline.STAGES[nth]
    found = stage(spark, corpus, "")
    assert found.columns == corpus.columns
    assert set(rows_of(found)) <= set(rows_of(corpus))
    assert found.count() > 0, name


def test_one_of_equal_and_of_near_texts_stays(spark, corpus):
    exact = [r["doc_id"] for r in corpus_pipeline.exact_dedup(spark, corpus, "").collect()]
    assert sum(d is not None and 20 <= d < 50 for d in exact) == 1 and {1, 2} & set(exact) != {1, 2}
    near = [r["doc_id"] for r in corpus_pipeline.near_dedup(spark, corpus, "").collect()]
    assert sum(d in (1, 2, 3) for d in near) == 1


def test_last_stage_decodes_to_the_text(spark, corpus):
    found = corpus_pipeline.tokens(spark, corpus, "")
    assert rows_of(found.select("doc_id", "text")) == rows_of(corpus.select("doc_id", F.coalesce("text", F.lit(""))))


def test_empty_tables_stay_empty(spark, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0


@pytest.fixture
def spread(spark, tmp_path):
    """A table of several files with copies and repeated lines."""
    rows = [(i, "a", prose(i % 40, 60) + "\nshared line of the site\n" + prose(i, 3)) for i in range(120)]
    docs = store(spark, rows, str(tmp_path / "spread"))
    docs.repartition(12, "doc_id").write.parquet(str(tmp_path / "files"))
    return spark.read.parquet(str(tmp_path / "files"))


def test_rows_are_the_same_after_executors_come_and_go(spark, spread):
    """More cores mean smaller splits, so that partitions begin elsewhere in the second scan."""

    def results():
        verdicts = quality.quality_verdicts(spread)
        yield lambda: verdicts
        yield lambda: corpus_pipeline._kept(spread, verdicts)
        yield lambda: exact_copies.exact_copies(spread)
        yield lambda: line_dedup.without_repeated_lines(spread)

    def run(between):
        found = []
        for make in results():
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
            df = make()
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", between)
            found.append(rows_of(df))
        return found

    try:
        assert run("2") == run("40")
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
