"""Stage-completion checks and output folders."""

from __future__ import annotations

from spendcast.session import fingerprint, path_exists, table_written


def test_only_finished_writes_count(spark, tmp_path):
    done = str(tmp_path / "done")
    spark.range(3).write.parquet(done)
    assert table_written(spark, done)
    # A folder holding data files but no commit marker, as a stopped write leaves it.
    partial = str(tmp_path / "partial")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partial)
    assert path_exists(spark, partial)
    assert not table_written(spark, partial)
    assert not table_written(spark, str(tmp_path / "missing"))


def test_fingerprint_is_stable():
    assert fingerprint("a", 1) == fingerprint("a", 1)
    assert fingerprint("a", 1) != fingerprint("a", 2)
