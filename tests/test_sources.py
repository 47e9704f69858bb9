"""Test table storage, CSV extracts, the shared staging folder and databases."""

import gzip
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from caretally.runtime.workspace import get_shared_folder, stage
from caretally.sources.csv_files import HeaderError, read_extract
from caretally.sources.numbered import AppendTable, VersionedTable
from caretally.sources.parquet import write_table
from tests.support import collect_sorted_rows


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.publish(spark.range(1))
    (tmp_path / "version=2").mkdir()
    (tmp_path / "version=2" / "part-0.parquet").write_text(
        "cut off on purpose, for the test"
    )
    assert versioned_table.read().count() == 1
    versioned_table.publish(spark.range(2))
    assert (
        versioned_table.numbers(),
        versioned_table.read().count(),
        versioned_table.read(1).count(),
    ) == ([1, 2], 2, 1)


def test_append_table_merges_schemas_across_batches(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path))
    append_table.append(table([(1,)], "a int"))
    append_table.append(table([("x", 2)], "b string, a int"))
    assert collect_sorted_rows(append_table.read(), "a", "b") == [(1, None), (2, "x")]


def test_write_table_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "ledger.xlsx").write_text("someone's work")
    with pytest.raises(FileExistsError, match="ledger.xlsx"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "ledger.xlsx").exists()


def test_stage_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_folder in path for path in stage(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )


def test_read_extract_matches_columns_by_trimmed_header(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        b"\xef\xbb\xbf day ,note, id\r\n2024-01-02,x,1\r\n"
    )
    (tmp_path / "two.csv").write_bytes(b'day,"note ",id\n,"two\nlines",2\n')
    assert collect_sorted_rows(
        read_extract(spark, str(tmp_path), "id int, day date")
    ) == [(1, date(2024, 1, 2)), (2, None)]


@pytest.mark.parametrize(
    ("header", "complaint"),
    [("id", r"two\.csv .* lacks .* day"), ("day,id", "different")],
)
def test_read_extract_rejects_invalid_header(spark, tmp_path, header, complaint):
    (tmp_path / "one.csv").write_text("id,day\n")
    (tmp_path / "two.csv").write_text(f"{header}\n")
    with pytest.raises(HeaderError, match=complaint):
        read_extract(spark, str(tmp_path), "id int, day date")


def test_read_extract_validates_headers_without_full_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        DataFrameReader, "text", lambda *_: pytest.fail("Every line was scanned.")
    )
    for i in range(150):
        (tmp_path / f"{i}.csv").write_text(f"id,note\n{i},x\n")
    assert read_extract(spark, str(tmp_path), "id int, note string").count() == 150
    (tmp_path / "75.csv").write_text("id\n75\n")
    with pytest.raises(HeaderError, match=r"75\.csv .* lacks .* note"):
        read_extract(spark, str(tmp_path), "id int, note string")


def test_read_extract_reads_all_rows_from_edge_case_files(spark, tmp_path):
    assert read_extract(spark, str(tmp_path), "id int, note string").isEmpty()
    # Synthetic file contents.
    contents = {
        "empty.csv": b"",
        "blank.csv": b"\r\n\r\n",
        "mark.csv": b"\xef\xbb\xbf",
        "header.csv": b"id,note",
        "late 100%+.CSV": b"\n" * 70_000 + b"id,note\n1,a\n1,a\n,\n",
        "returns.txt": b"\rid,note\r2,b\r",
        "windows.csv": b'\r\n"id", note \r\n3,\r\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    extract_df = read_extract(spark, str(tmp_path), "id int, note string")
    assert collect_sorted_rows(extract_df) == [
        (None, None),
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, None),
    ]


def test_read_extract_validates_compressed_file_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("note,id\na,1\n")
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(b"note,id\nb,2\n"))
    assert collect_sorted_rows(
        read_extract(spark, str(tmp_path), "id int, note string")
    ) == [(1, "a"), (2, "b")]
    (tmp_path / "three.csv.gz").write_bytes(gzip.compress(b"id,note\n3,c\n"))
    with pytest.raises(HeaderError, match="different headers"):
        read_extract(spark, str(tmp_path), "id int, note string")


def test_read_extract_supports_hadoop_filesystem_uris(spark, tmp_path):
    (tmp_path / "one.csv").write_text("note,id\na,1\n")
    mount_conf_key = "fs.viewfs.mounttable.exports.link./claims"
    spark.conf.set(mount_conf_key, tmp_path.as_uri())
    try:
        assert collect_sorted_rows(
            read_extract(spark, "viewfs://exports/claims", "id int, note string")
        ) == [(1, "a")]
    finally:
        spark.conf.unset(mount_conf_key)
