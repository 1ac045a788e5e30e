"""Tests for token files: lossless round trips, parallel reads and ORC data skipping."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from plumecast.llm import tokenizing
from plumecast.llm.queries import TOKENIZER_NAME, token_manifest
from plumecast.llm.token_files import read_token_files, write_token_files
from plumecast.llm.tokenizing import Encoder
from tests.llm.corpus import documents, get_physical_plan, prose

TEXT_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0\u2003.,'!-1éÉßΣİ中😀\u0301\0",
    "word",
    "Word",
    "'s",
    "'LL",
    "<|endoftext|>",
]
JOINED_FRAGMENTS_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map(
    "".join
)
TEXTS_STRATEGY = st.lists(
    st.none() | st.text(max_size=30) | JOINED_FRAGMENTS_STRATEGY, max_size=6
)


def get_vocabulary_path(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_under_cache_eviction(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 5)
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_IDS", 2000)
    encoder = Encoder(Path(get_vocabulary_path(name)).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    assert encoder.by_word == by_word

    @given(TEXTS_STRATEGY)
    @settings(deadline=None, max_examples=500)
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
            == expected
        )

    assert_matches_tokenizer()


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, ids_of, uncoalesced):
    rows = [
        (None, "no id"),
        (-5, None),
        (2, ""),
        (3, prose(100_000, 1)),
        (4, "one"),
        (4, "other"),
        *[(7, "copy")] * 40,
    ]
    write_token_files(
        documents(spark, rows), f"{tmp_path}/a", get_vocabulary_path(), end_id=1
    )
    actual = read_token_files(spark, f"{tmp_path}/a").orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert sorted(row.token_ids for row in actual) == sorted(
        ids_of(text) for _, text in rows
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.token_ids) for row in actual)
    )
    ids_per_file = [
        orc.read_table(file)["token_ids"].to_pylist()
        for file in sorted(Path(tmp_path, "a/ids").glob("*.orc"))
    ]
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == [
        row.token_ids for row in actual
    ]

    write_token_files(
        documents(spark, []), f"{tmp_path}/b", get_vocabulary_path(), end_id=1
    )
    assert read_token_files(spark, f"{tmp_path}/b").isEmpty()


def test_interrupted_export_preserves_previous_output_and_can_be_retried(
    spark, tmp_path, stop_at_commit
):
    def export(doc_id):
        write_token_files(
            documents(spark, [(doc_id, "text")]),
            str(tmp_path),
            get_vocabulary_path(),
            end_id=1,
        )

    export(1)
    stop_at_commit("ids")
    with pytest.raises(InterruptedError):
        export(2)
    assert read_token_files(spark, str(tmp_path)).select("doc_id").collect() == [(1,)]
    export(2)
    assert read_token_files(spark, str(tmp_path)).select("doc_id").collect() == [(2,)]


def test_orc_stripes_support_parallel_reads_and_data_skipping(spark, tmp_path):
    docs = spark.range(0, 40_000, 2, 1).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    write_token_files(
        docs,
        f"{tmp_path}/t",
        get_vocabulary_path(),
        end_id=1,
        stripe_bytes=256 << 10,
        compression="none",
    )
    files = [orc.ORCFile(file) for file in Path(tmp_path, "t/ids").glob("*.orc")]
    assert (
        sum(file.nstripes for file in files) > 2 * len(files)
        and files[0].row_index_stride == 1000
    )
    (n_tokens,) = (
        read_token_files(spark, f"{tmp_path}/t").groupBy().sum("n_tokens").first()
    )
    assert sum(file.file_length for file in files) < 2.5 * n_tokens

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 256 << 10)
    session.conf.set("spark.sql.adaptive.enabled", False)
    tokens_df = read_token_files(session, f"{tmp_path}/t")
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 2 * len(
        files
    )

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = tokens_df.filter(f"doc_id = {doc_id}")
        matched_rows = lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(matched_rows), scan.metrics().apply("numOutputRows").value()

    # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(1001) == (
        0,
        0,
    ) and count_matched_and_scanned_rows(1000) == (1, 1000)
    lookup_plan = get_physical_plan(
        read_token_files(spark, f"{tmp_path}/t").filter("doc_id = 1000")
    )
    assert "EqualTo(doc_id,1000)" in lookup_plan and "Aggregate" not in lookup_plan


def test_sample_manifest_matches_reference(spark, sample_dir, ids_of):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = ids_of(row["text"])
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert sorted(token_manifest(spark, sample_dir).collect()) == expected
