"""Tests for running a corpus job by name from the command line."""

from mastwatch.llm.__main__ import main
from tests.checks import column
from tests.llm.corpora import documents


def test_cli_writes_job_output(spark, tmp_path):
    documents(spark, ["same", "other", "SAME"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["exact_dedup", "--data", str(tmp_path), "--output", f"{tmp_path}/groups"])
    assert column(spark.read.parquet(f"{tmp_path}/groups"), "keep_id") == [1, 2, 2]
