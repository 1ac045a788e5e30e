"""Tests that Python workers are released before stages that do not need them."""

import os

import corpus_pipeline
from plumecast.session import create_local_df


def test_python_workers_are_released_before_mixing(spark, tmp_path):
    def get_worker_pids():
        return set(
            spark.sparkContext.parallelize([0] * 16, 16)
            .map(lambda _: os.getpid())
            .collect()
        )

    create_local_df(
        spark, [(1, "one two")], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = create_local_df(
        spark, [(1, "one two"), (2, "three")], "doc_id bigint, text string"
    )
    initial_pids = get_worker_pids()
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert [row.doc_id for row in decontaminated_df.collect()] == [
        2
    ] and not initial_pids & get_worker_pids()
