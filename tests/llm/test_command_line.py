"""Tests for the command-line interface to the corpus operators."""

import pyarrow.parquet as pq

from plumecast.llm.__main__ import main
from plumecast.llm.token_files import read_token_files
from tests.comparing import assert_same_rows


def test_command_writes_manifest_alongside_token_files(spark, sample_dir, tmp_path):
    main(["token_manifest", sample_dir, str(tmp_path)])
    manifest = pq.read_table(tmp_path / "token_manifest").drop_columns("ids_crc32")
    assert_same_rows(
        manifest, read_token_files(spark, f"{tmp_path}/tokens").drop("token_ids")
    )
