"""End-to-end tests for the five-stage pipeline on a corpus seeded with known cases."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from plumecast.llm.frames import stored
from plumecast.session import create_local_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, with_conflicting_columns, words

CLEAN = range(200)
JUNK = range(200, 240)
TOXIC = range(240, 280)
COPY = 300
NEAR_COPY = 301
LEAK = 302
BLANK = 303
LONG = 304


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write the input tables and return their directory. The low-quality and toxic texts are synthetic."""
    texts = [(seed, prose(120, seed)) for seed in CLEAN] + [
        (seed, "$$$ ".join(words(120, seed))) for seed in JUNK
    ]
    texts += [(seed, f"{prose(120, seed)} blockhead") for seed in TOXIC]
    texts += [
        (COPY, prose(120, 1)),
        (NEAR_COPY, f"{prose(120, 2)} more"),
        (LEAK, f"{prose(99, 900)} {prose(15, 901)}"),
    ]
    texts += [
        (BLANK, None),
        (BLANK, ""),
        (None, prose(120, 902)),
        texts[3],
        (LONG, prose(60_000, 903)),
    ]
    rows = [
        (*row, ["en", "de", None][i % 3], ["a", "a", "b", None][i % 4], None)
        for i, row in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(0, 280, 2)
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_local_df(spark, rows, DOCUMENTS_SCHEMA)
        ),
        "labels": create_local_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_df(
            spark, [(1, prose(30, 901))], "item_id bigint, text string"
        ),
    }
    data_dir = tmp_path_factory.mktemp("planted")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stage_results(spark, planted_dir):
    docs = input_docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = stored(stage(spark, docs, planted_dir))
        results[name] = docs.orderBy("doc_id").collect()
    return results


def test_each_stage_removes_only_expected_documents(stage_results):
    ids_by_stage = {
        name: [row.doc_id for row in rows] for name, rows in stage_results.items()
    }
    assert ids_by_stage["quality"] == [
        None,
        *sorted([*CLEAN, 3]),
        COPY,
        NEAR_COPY,
        LEAK,
        LONG,
    ]
    assert ids_by_stage["near_duplicates"] == [None, *CLEAN, LEAK, LONG]
    assert ids_by_stage["decontamination"] == [None, *CLEAN, LONG]
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
        and len(ids_by_stage["mixing"]) > 160
    )
    assert ids_by_stage["token_files"] == ids_by_stage["mixing"]


def test_output_is_unchanged_after_repeated_executor_loss(
    spark, planted_dir, stage_results, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_and_simulate_executor_loss(writer, path):
        original_write(writer, path)
        written_paths.append(path)
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_simulate_executor_loss)
    assert (
        corpus_pipeline.run(spark, planted_dir).orderBy("start").collect()
        == stage_results["token_files"]
    )
    assert len(written_paths) > len(corpus_pipeline.STAGES)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_accepts_an_empty_table(spark, planted_dir, stage):
    assert stored(
        stage(spark, stored(create_local_df(spark, [], DOCUMENTS_SCHEMA)), planted_dir)
    ).isEmpty()
