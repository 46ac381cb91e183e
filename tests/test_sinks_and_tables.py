"""CSV sink round trip and declared CSV reading."""

# Names, addresses, companies and figures below are made up for the tests.

import os

import pytest
from pyspark.sql import functions as F

from callboard.sources.sinks import read_report_csv, write_csv_parts, write_single_csv
from callboard.sources.tables import DEFAULT_SPECS, TableSpec, load_declared_tables, read_declared_csv, resolve_table_paths

SCHEMA = "id bigint, text string, amount double"


def _data_files(path):
    return [f for f in os.listdir(path) if f.endswith(".csv")]


def test_round_trip_keeps_text_exactly(spark, tmp_out):
    rows = [
        (1, "AAA", 1.5),
        (2, "a, b", None),
        (3, "  outer  and  doubled  ", 12345678.9),
        (4, 'quote " inside', -0.25),
        (5, "", 0.0),
        (6, None, 1e-9),
        (7, "x" * 5000, 3.0),
        (None, "line\nbreak", 2.0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tmp_out, "out")
    write_single_csv(spark.createDataFrame([(9, "old", 1.0)], SCHEMA), path)
    write_single_csv(df, path)
    assert len(_data_files(path)) == 1
    with open(os.path.join(path, _data_files(path)[0])) as fh:
        assert fh.readline().strip() == "id,text,amount"
    back = read_report_csv(spark, path, SCHEMA).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, back), key=key) == sorted(rows, key=key)


def test_empty_result_writes_header_only(spark, tmp_out):
    path = os.path.join(tmp_out, "empty")
    write_single_csv(spark.createDataFrame([], SCHEMA), path)
    assert read_report_csv(spark, path, SCHEMA).count() == 0


def test_declared_read_binds_by_position_and_nulls_bad_fields(spark, tmp_out):
    spec = TableSpec("t", "t.csv", ("id", "n", "s"), ("bigint", "int", "string"))
    folder = os.path.join(tmp_out, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("x,y,z\n1,zz,a\n2,3000000000,b\n3,4\n4,5,c,extra\n")
    got = sorted(map(tuple, load_declared_tables(spark, folder, {"t": spec})["t"].collect()))
    assert got == [(1, None, "a"), (2, None, "b"), (3, 4, None), (4, 5, "c")]


def test_override_applies_to_its_own_table_only():
    paths = resolve_table_paths("/base", DEFAULT_SPECS, {"call_areas": "/elsewhere/calls.csv"})
    assert paths == {
        "staff": "/base/dataset_two.csv",
        "call_areas": "/elsewhere/calls.csv",
        "deals": "/base/dataset_three.csv",
    }
    with pytest.raises(KeyError):
        resolve_table_paths("/base", DEFAULT_SPECS, {"calls": "/x"})


def test_missing_path_is_an_error(spark, tmp_out):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        load_declared_tables(spark, os.path.join(tmp_out, "nowhere"))


def test_declared_reader_reads_what_the_sink_writes(spark, tmp_out):
    spec = TableSpec("t", "t", ("id", "name", "amount"), ("bigint", "string", "double"))
    rows = [(1, 'Say "hi, all" now', 2.5), (2, '"', 0.5), (3, "plain, text", None)]
    write_single_csv(spark.createDataFrame(rows, "id bigint, name string, amount double"), tmp_out)
    assert sorted(tuple(r) for r in read_declared_csv(spark, spec, tmp_out).collect()) == rows


def test_parts_are_written_side_by_side_and_read_as_one_table(spark, tmp_out):
    spec = TableSpec("t", "t", ("id", "name"), ("bigint", "string"))
    rows = [(i, f"name, {i}") for i in range(30)]
    write_csv_parts(spark.createDataFrame(rows, "id bigint, name string").repartition(3), tmp_out)
    assert len(_data_files(tmp_out)) == 3
    assert sorted(map(tuple, read_declared_csv(spark, spec, tmp_out).collect())) == rows


def test_one_large_file_is_written_and_read_in_blocks(spark, tmp_out):
    texts = ["plain", 'say "hi"', "two\nlines", '"\n"', "a\r\nb", "", None, " x, y ", "\n\n", "é" * 90]
    rows = [(i, texts[i % 10], i / 4) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    write_single_csv(df, tmp_out, [F.col("id").desc()], block_bytes=700)
    assert len(_data_files(tmp_out)) == 1 and os.path.exists(os.path.join(tmp_out, "_SUCCESS"))
    whole = read_report_csv(spark, tmp_out, SCHEMA)
    assert [r.id for r in whole.collect()] == list(range(199, -1, -1))
    back = read_report_csv(spark, tmp_out, SCHEMA, block_bytes=700)
    assert sorted(map(tuple, back.collect())) == rows
    per_task = back.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 5 and max(r["count"] for r in per_task) < 50
