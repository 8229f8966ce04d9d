"""Exactly-once loading of new log files, across reruns and interrupted runs.

The log lines are made up for the test.
"""

from __future__ import annotations

from spendcast.operators import incremental, ingest

SCHEMA = "line_id long, file_name string, line string"


def lines_of(spark, files):
    rows, i = [], 0
    for name, lines in files.items():
        for line in lines:
            i += 1
            rows.append((i, name, line))
    return spark.createDataFrame(rows, SCHEMA)


FILES = {
    "day1.txt": ["1 20200101 1 1.00", "junk", "2 20200102 1 2.00"],
    "day2.txt": ["3 20200103 1 3.00", "3 20200103 1 3.00"],
    "day3.txt": ["4 20200104 1 4.00", "5 20201301 1 5.00"],
}


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_each_file_is_loaded_once(spark, tmp_path):
    table = str(tmp_path / "table")
    first_two = lines_of(spark, {k: FILES[k] for k in ("day1.txt", "day2.txt")})
    assert incremental.append_new_files(first_two, table) == 2
    assert incremental.append_new_files(first_two, table) == 0
    everything = lines_of(spark, FILES)
    assert incremental.append_new_files(everything, table) == 1
    assert incremental.append_new_files(everything, table) == 0
    expected = ingest.valid_transactions(ingest.classify_lines(everything))
    assert as_set(incremental.read_loaded(spark, table)) == as_set(expected)
    manifest = {r["file_name"]: (r["lines"], r["valid"]) for r in incremental.loaded_files(spark, table).collect()}
    assert manifest == {"day1.txt": (3, 2), "day2.txt": (2, 2), "day3.txt": (2, 1)}


def test_interrupted_load_is_invisible_and_redone(spark, tmp_path):
    table = str(tmp_path / "table")
    everything = lines_of(spark, FILES)
    # A run that stopped after writing data but before its manifest entry.
    ingest.valid_transactions(ingest.classify_lines(everything)).write.parquet(f"{table}/data/load=0")
    assert incremental.read_loaded(spark, table).count() == 0
    assert incremental.append_new_files(everything, table) == 3
    expected = ingest.valid_transactions(ingest.classify_lines(everything))
    got = incremental.read_loaded(spark, table)
    assert got.count() == expected.count()
    assert as_set(got) == as_set(expected)
