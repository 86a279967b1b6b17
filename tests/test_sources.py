"""Read/write round trips for every format, using synthetic edge-case strings."""

import json
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from tablewright.sources import csv_files, json_lines, parquet, text_files
from tablewright.sources.parquet import read_parquet, write_parquet
from tablewright.sources.versions import publish_version
from tests.support import rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_STRINGS = [
    " pad\t",
    'say "hi", ok',
    "back\\",
    'a\\"b',
    "a\r\nb\n\nc\rd",
    "#x",
    "NaN",
    f"{BOM}ё😀",
]


def test_csv_round_trip_preserves_text_and_microseconds(spark, frame, tmp_path):
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 123456)
    df = frame(
        "t string, x double, at timestamp_ntz",
        [(t, 0.1, timestamp) for t in EDGE_CASE_STRINGS],
    )
    missing_df = frame("t string, x double, at timestamp_ntz", [("", math.nan, None)])
    csv_files.write_csv(df.union(missing_df).coalesce(2), str(tmp_path))
    result = csv_files.read_csv_with_schema(spark, str(tmp_path), df.schema)
    assert rows(result) == [(None, None, None), *rows(df)]


def test_csv_schema_inference_handles_bom_and_crlf(spark, tmp_path):
    file = tmp_path / "in.csv"
    file.write_bytes(f'{BOM}n,x,t\r\n1,NaN," a\nb"\r\n2,0.5,\r\n'.encode())
    result = csv_files.read_csv(spark, str(file))
    assert result.dtypes == [("n", "int"), ("x", "double"), ("t", "string")]
    assert rows(result) == [(1, None, " a\nb"), (2, 0.5, None)]


def test_typed_csv_nulls_invalid_values_and_rejects_header_mismatch(spark, tmp_path):
    file = tmp_path / "in.csv"
    file.write_text("WEIGHT,DOB\n80.0,1990-01-02\n7.5,TBD\n")
    result = csv_files.read_csv_typed(
        spark, str(file), {"weight": "int", "dob": "date"}
    )
    assert rows(result) == [(None, None), (80, datetime(1990, 1, 2).date())]
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv_typed(
            spark, str(file), {"dob": "date", "weight": "int"}
        ).collect()


def test_locale_csv(spark, tmp_path):
    file = tmp_path / "in.csv"
    file.write_text("nox;medv\n0,538;null\n?;2,4e1\n")
    assert rows(csv_files.read_csv_locale(spark, str(file))) == [
        (None, 24.0),
        (0.538, None),
    ]


def test_json_records_have_explicit_nulls(spark, frame, tmp_path):
    df = frame(
        "`t.1` string, x double",
        [(t, math.nan) for t in (*EDGE_CASE_STRINGS, "", None)],
    )
    json_lines.write_json_records(df, str(tmp_path))
    actual = [
        json.loads(r.record)
        for r in json_lines.read_json_records(spark, str(tmp_path)).collect()
    ]
    expected = [{"t.1": text, "x": None} for text in (*EDGE_CASE_STRINGS, "", None)]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_rerun_overwrites_output_only_on_success(spark, frame, tmp_path):
    table_dir = str(tmp_path / "table")

    def fail_mid_write(path):
        Path(path).mkdir(parents=True)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        publish_version(spark, table_dir, fail_mid_write)
    with pytest.raises(FileNotFoundError, match="ever finished"):
        read_parquet(spark, table_dir)
    write_parquet(frame("x int", [(1,)]), table_dir)
    with pytest.raises(RuntimeError):
        publish_version(spark, table_dir, fail_mid_write)
    assert rows(read_parquet(spark, table_dir)) == [(1,)]
    write_parquet(frame("x int", [(2,)]), table_dir)
    assert rows(read_parquet(spark, table_dir)) == [(2,)]


def test_append_is_visible_only_after_metadata_is_written(
    spark, frame, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise RuntimeError("stopped")

    parquet.append_parquet(frame("n int", [(1,)]), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(parquet, "write_text", fail_write)
        parquet.append_parquet(frame("n int", [(2,)]), str(tmp_path))
    parquet.append_parquet(frame("n int", [(3,)]), str(tmp_path))
    assert rows(read_parquet(spark, str(tmp_path))) == [(1,), (3,)]


def test_remote_directory_listing_is_lazy_and_paginated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "MOUNTED_SCHEME", "nothing:")
    monkeypatch.setattr(text_files, "PAGE_NAMES", 2)
    files = {f"_{i}.txt": "x" * i for i in range(5)}
    # Create the files after defining the DataFrame, so an eager listing would miss them.
    df = text_files.read_text_files(spark, str(tmp_path))
    (tmp_path / "nested").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert dict(df.collect()) == files


@pytest.mark.parametrize("mounted", ["file:", "nothing:"])
def test_recursive_listing_includes_nested_files(spark, tmp_path, monkeypatch, mounted):
    monkeypatch.setattr(text_files, "MOUNTED_SCHEME", mounted)
    files = {
        "a.txt": "top",
        "x/a.txt": "inner",
        "x/_50% #/z/a.txt": "",
        "y/b.txt": "other",
    }
    (tmp_path / "empty").mkdir()
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    if mounted == "file:":
        (tmp_path / "x" / "loop").symlink_to(tmp_path)
    result = text_files.read_text_files(spark, str(tmp_path), recursive=True)
    assert rows(result) == sorted(files.items())


def test_read_files_yields_size_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "BATCH_BYTES", 30)
    files = {f"{i}.txt": f"{i:10}" for i in range(40)}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    listing = pa.record_batch(
        {"folder": [tmp_path.as_uri()] * len(files), "name": list(files)}
    )
    batches = list(text_files._read_files(iter([listing])))
    assert list(map(len, batches)) == [3] * 13 + [1]
    assert dict(zip(*pa.Table.from_batches(batches).to_pydict().values())) == files


def test_converts_hadoop_uris_to_arrow_uris():
    assert (
        text_files.to_arrow_uri("s3a://bucket/s3a:%20songs")
        == "s3://bucket/s3a:%20songs"
    )
    for uri in ("file:/songs", "hdfs://host:8020/songs", "gs://bucket/songs"):
        assert text_files.to_arrow_uri(uri) == uri


def test_read_text_files_includes_empty_and_hidden_files(spark, tmp_path):
    input_dir = tmp_path / "my songs 100%"
    (input_dir / "nested").mkdir(parents=True)
    (input_dir / "nested" / "skipped.txt").write_text("no")
    files = {"_a.txt": "", ".b.txt": f"{BOM}x\r\ny", "50% +#* ё.gz": " z "}
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
    assert dict(text_files.read_text_files(spark, str(input_dir)).collect()) == files
