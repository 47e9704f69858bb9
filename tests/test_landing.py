"""Test ingestion from landing folders and web pages. All data is synthetic, and some is deliberately malformed."""

import json
from datetime import date, datetime

import pytest

from caretally.operators.quality import DataQualityError
from caretally.plans import landing
from caretally.plans.landing import intake
from caretally.plans.landing.archive import read_archived_files
from caretally.plans.landing.coverage import load_coverage
from caretally.runtime.workspace import stage
from caretally.sources.landing import (
    list_files,
    read_lines,
    read_records,
    parse_text_records,
)
from caretally.sources.numbered import AppendTable, VersionedTable
from caretally.sources.transfer import write_files, escape_file_name
from caretally.sources.web_pages import RetryPolicy
from caretally.streaming.files import start_award_ingest
from caretally.streaming.replay import process_available_and_stop
from tests.support import (
    get_data_file_mtimes,
    collect_sorted_rows,
    stopping_at,
    write_tables,
)

AWARDS_CSV = "full_name,facility,bonus_type,effective_date,total_amount\nAnn Ash,,Quality,2024-03-10,5\ncut,off"


def files(**contents):
    return [
        {
            "file_name": f"{name}.csv",
            "file_text": text,
            "arrived_at": datetime(2024, month, 1),
            "declared_rows": 2,
        }
        for month, (name, text) in enumerate(contents.items(), start=6)
    ]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "awards_1.csv").write_text(AWARDS_CSV)
    return tmp_path / "inbox"


def test_write_files_preserves_content_and_stays_in_target_dir(
    spark, awkward_dir, tmp_path
):
    archive_df = read_archived_files(spark, awkward_dir).where("file_text IS NOT NULL")
    write_files(archive_df, str(tmp_path))
    expected = {
        escape_file_name(row.file_name): row.file_text.encode()
        for row in archive_df.collect()
    }
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == expected
    assert collect_sorted_rows(list_files(spark, str(tmp_path))) == collect_sorted_rows(
        archive_df, "file_name"
    )


def test_split_reads_match_whole_file_reads(spark, awkward_dir, tmp_path):
    landing_dir = str(tmp_path)
    write_files(read_archived_files(spark, awkward_dir, "*.csv"), landing_dir)
    records = collect_sorted_rows(read_records(spark, landing_dir))
    lines = collect_sorted_rows(read_lines(spark, landing_dir))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        assert (
            collect_sorted_rows(read_records(spark, landing_dir, whole_file_bytes=100))
            == records
        )
        assert (
            collect_sorted_rows(read_lines(spark, landing_dir, whole_file_bytes=100))
            == lines
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        collect_sorted_rows(
            parse_text_records(
                read_archived_files(spark, awkward_dir, "*.csv"), whole_file_bytes=100
            )
        )
        == records
    )


def test_manifest_accepts_only_valid_files(spark, tmp_path):
    landing_files = files(
        awards_20240601_1=AWARDS_CSV, awards_20240701_2="header only", stray=AWARDS_CSV
    )
    landing.landing_file_manifest(
        spark, write_tables(tmp_path, landing_files=landing_files), str(tmp_path)
    )
    accepted_files = {
        path.name: path.read_text() for path in (tmp_path / "accepted").iterdir()
    }
    assert accepted_files == {"awards_20240601_1.csv": AWARDS_CSV}


def test_files_load_exactly_once_across_failures_and_reruns(
    spark, table, inbox, tmp_path, monkeypatch
):
    routes_df = table(
        [("awards_*.csv", "awards"), ("*.csv", "others")],
        "pattern string, target_table string",
    )
    (inbox / "notes.csv").write_text("note,note\nfirst,second")
    with stopping_at(monkeypatch, "ledger/others"):
        landing.load_landing_folder(spark, str(inbox), str(tmp_path), routes_df)
    committed_mtimes = get_data_file_mtimes(tmp_path / "tables" / "awards")
    (inbox / "awards_2.csv").write_text(" full_name ,reason\nBo Ash,late")
    for _ in range(2):
        report_df = landing.load_landing_folder(
            spark, str(inbox), str(tmp_path), routes_df
        )

    assert collect_sorted_rows(report_df) == [
        ("awards_1.csv", "awards", 1, 1),
        ("awards_2.csv", "awards", 1, 0),
        ("notes.csv", "others", 1, 0),
    ]
    assert (
        committed_mtimes
        and committed_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    )
    awards_df, others_df, errors_df = (
        AppendTable(spark, str(tmp_path / name)).read()
        for name in ("tables/awards", "tables/others", "errors/awards")
    )
    assert collect_sorted_rows(awards_df, "full_name", "total_amount", "reason") == [
        ("Ann Ash", "5", None),
        ("Bo Ash", None, "late"),
    ]
    assert collect_sorted_rows(others_df, "note", "raw_fields") == [
        ("first", [("note", "first"), ("note", "second")])
    ]
    assert collect_sorted_rows(errors_df) == [("awards_1.csv", "cut,off")]


def test_malformed_records_are_dropped_or_fail_load_by_mode(spark, inbox, tmp_path):
    with pytest.raises(DataQualityError, match="awards_1.csv"):
        landing.load_award_files(spark, str(inbox), str(tmp_path), mode="fail")
    assert not get_data_file_mtimes(tmp_path)
    valid_df = landing.load_award_files(spark, str(inbox), str(tmp_path), mode="drop")
    assert collect_sorted_rows(valid_df) == [
        ("awards_1.csv", "Ann Ash", None, "Quality", date(2024, 3, 10), 5.0)
    ]


def test_schema_evolution_adds_column_on_load_and_drops_column_on_rewrite(
    spark, tmp_path
):
    landing_files = files(
        hours_1="first_name,pay_code\nAnn,CALL", hours_2="cost_center,first_name\nC7,Bo"
    )
    data_dir = write_tables(tmp_path, landing_files=landing_files)
    result_df = landing.hours_schema_evolution(
        spark, data_dir, str(tmp_path), drop_column="pay_code"
    )
    assert collect_sorted_rows(result_df, "load_run", "first_name", "cost_center") == [
        (1, "Ann", None),
        (2, "Bo", "C7"),
    ]
    assert (
        "cost_center"
        not in spark.read.parquet(str(tmp_path / "hours" / "batch=1")).columns
    )
    assert (
        "pay_code" not in spark.read.parquet(str(tmp_path / "hours_rewritten")).columns
    )


def test_feed_is_written_with_inferred_schema(spark, tmp_path):
    csv_text = "n,x,day,ok,huge,empty\n1,1,2024-01-02,TRUE,99999999999999999999,\n-2,2.5,,false,1,"
    landing.landing_schema_inference(
        spark,
        write_tables(tmp_path, landing_files=files(mileage_1=csv_text)),
        str(tmp_path),
    )
    stored_df = spark.read.parquet(str(tmp_path / "mileage" / "table")).drop(
        "file_name", "raw_fields"
    )
    assert [data_type for _, data_type in stored_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "boolean",
        "string",
        "string",
    ]
    assert collect_sorted_rows(stored_df)[1] == (
        1,
        1.0,
        date(2024, 1, 2),
        True,
        "99999999999999999999",
        None,
    )


def test_retry_policy_uses_exponential_backoff():
    assert RetryPolicy(attempts=4, first_wait_seconds=0.5).waits() == [0, 0.5, 1, 2]


def test_failed_pages_are_retried_dead_lettered_and_recovered_on_rerun(
    spark, table, tmp_path
):
    response = json.dumps({"records": [{"account": "A1"}]})
    requested_pages = []

    def flaky_fetch(request):
        requested_pages.append(request["page"])
        if request["page"] == "down":
            raise ConnectionError("no answer")
        return (
            response[:-1]
            if request["page"] == "flaky" and requested_pages.count("flaky") < 3
            else response
        )

    requests_df = table([("fine",), ("flaky",), ("down",)], "page string")
    retry_policy = RetryPolicy(3, 0.001)
    dead_letter_table = VersionedTable(spark, str(tmp_path / "dead_letters"))
    assert collect_sorted_rows(
        load_coverage(requests_df, flaky_fetch, str(tmp_path), retry_policy), "page"
    ) == [("fine",), ("flaky",)]
    assert collect_sorted_rows(dead_letter_table.read()) == [
        ("down", "ConnectionError: no answer", 3)
    ]
    recovered_df = load_coverage(
        requests_df, lambda request: response, str(tmp_path), retry_policy
    )
    assert collect_sorted_rows(recovered_df, "page") == [
        ("down",),
        ("fine",),
        ("flaky",),
    ]
    assert dead_letter_table.read().isEmpty()


@pytest.mark.parametrize("whole_file_bytes", [1, 7, 10**6])
def test_bom_and_last_line_handling_is_independent_of_size_threshold(
    spark, tmp_path, whole_file_bytes
):
    contents = {
        "a.csv": "\ufeffh\r\n\ufeffx\r\r\nh\ny\r",
        "b.csv": "\r\n\n\rh\n\r",
        "c.csv": "\r\n",
        "d.csv": "\n\r",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    records_df = read_records(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert collect_sorted_rows(records_df, "file_name", "header", "line") == [
        *(("a.csv", ["\ufeffh"], line) for line in (None, "h", "y\r", "\ufeffx\r")),
        *(("b.csv", ["\rh"], line) for line in (None, "\r")),
        ("d.csv", ["\r"], None),
    ]
    lines_df = read_lines(
        spark, str(tmp_path), "a.csv", whole_file_bytes=whole_file_bytes
    )
    assert collect_sorted_rows(lines_df) == [
        ("",),
        ("h",),
        ("y",),
        ("\ufeffh",),
        ("\ufeffx",),
    ]


def test_streaming_ingest_preserves_content_and_limits_batch_size(
    spark, inbox, tmp_path
):
    (inbox / "awards_2 é.csv").write_bytes(
        "\ufeff\nBo Ash,S1,Quality,2024-01-01,5\r".encode()
    )
    target_path = str(tmp_path / "raw")
    process_available_and_stop(
        start_award_ingest(
            spark,
            str(inbox),
            target_path,
            str(tmp_path / "checkpoint"),
            max_batch_bytes=1,
        )
    )
    raw_table = AppendTable(spark, target_path)
    assert raw_table.numbers() == [1, 2]
    assert collect_sorted_rows(raw_table.read(), "full_name", "total_amount") == [
        ("Ann Ash", "5"),
        ("Bo Ash", "5\r"),
        ("cut", None),
    ]


def test_special_and_wide_headers_map_to_columns(spark, tmp_path):
    special_columns = [
        "full_name",
        "CHARGE $",
        "Duration (hours)",
        "prénom",
        "trip-date",
        "a.b",
        "`",
        "kind",
        "line",
    ]
    wide_columns = [f"c{i}" for i in range(1001)]
    landing_files = files(
        mileage_1=f"{','.join(special_columns)}\nAnn,1,2,3,4,5,6,7,8",
        hours_1="\n".join([",".join(wide_columns)] * 2),
    )
    data_dir = write_tables(tmp_path, landing_files=landing_files)
    landing.landing_load_by_name(spark, data_dir, str(tmp_path))
    landing.landing_schema_inference(spark, data_dir, str(tmp_path))

    def read_first_row(table_path):
        return (
            spark.read.parquet(str(tmp_path / table_path))
            .drop("file_name", "batch")
            .first()
            .asDict()
        )

    assert read_first_row("tables/mileage_feed") == dict(
        zip(special_columns, ["Ann", *"12345678"], strict=True), raw_fields=None
    )
    assert read_first_row("mileage/table") == dict(
        zip(special_columns, ["Ann", *range(1, 9)], strict=True), raw_fields=None
    )
    assert read_first_row("tables/hours_feed") == dict(
        zip(wide_columns, wide_columns, strict=True), raw_fields=None
    )


def test_manifest_includes_long_and_non_ascii_file_names(spark, tmp_path):
    landing_files = files(**{"給与" * 40: AWARDS_CSV, "% " * 120: AWARDS_CSV})
    manifest_df = landing.landing_file_manifest(
        spark, write_tables(tmp_path, landing_files=landing_files)
    )
    assert (
        collect_sorted_rows(manifest_df, "record_count", "status")
        == [(2, "bad_name")] * 2
    )


def test_schema_evolution_rerun_loads_only_new_files(spark, tmp_path):
    landing_files = files(
        hours_1="first_name\nAnn", hours_2="first_name\nBo", hours_3="first_name\nCy"
    )
    for run_index, file_count in enumerate((2, 3, 3)):
        data_dir = write_tables(
            tmp_path / str(run_index), landing_files=landing_files[:file_count]
        )
        loaded_df = landing.hours_schema_evolution(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(loaded_df, "first_name", "load_run") == [
        ("Ann", 1),
        ("Bo", 2),
        ("Cy", 2),
    ]


def test_deeply_nested_page_is_dead_lettered_without_failing_load(
    spark, table, tmp_path
):
    responses = {
        "good": '{"records": [{"account": "A1"}]}',
        "deep": '{"records": ' + "[" * 200_000,
    }
    requests_df = table([(page,) for page in responses], "page string")
    loaded_df = load_coverage(
        requests_df,
        lambda request: responses[request["page"]],
        str(tmp_path),
        RetryPolicy(1),
    )
    assert collect_sorted_rows(loaded_df, "page") == [("good",)]
    assert collect_sorted_rows(
        VersionedTable(spark, str(tmp_path / "dead_letters")).read(), "page"
    ) == [("deep",)]


def test_small_files_are_packed_into_few_partitions(spark, inbox, monkeypatch):
    for i in range(2, 401):
        (inbox / f"awards_{i}.csv").write_text(AWARDS_CSV)
    partition_counts = []

    def stage_spy(df, *partition_by):
        partition_counts.append(df.rdd.getNumPartitions())
        return stage(df, *partition_by)

    monkeypatch.setattr(intake, "stage", stage_spy)
    report_df = landing.load_landing_folder(spark, str(inbox))
    assert (
        collect_sorted_rows(report_df, "loaded_rows", "rejected_rows") == [(1, 1)] * 400
    )
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism


def test_failed_load_restores_session_config(spark, inbox, monkeypatch):
    spark.conf.set("spark.sql.files.openCostInBytes", "1m")
    try:
        original_conf = spark.conf.getAll
        with stopping_at(monkeypatch, "ledger/"):
            landing.load_landing_folder(spark, str(inbox))
        assert spark.conf.getAll == original_conf
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_load_report_covers_edge_case_files_across_many_targets(spark, tmp_path):
    feeds = [f"feed{i}" for i in range(7)]
    duplicate_files = {
        f"{feed}_{copy_index}": "a,b\n1,2\n\n1,2\r\n,\n3"
        for copy_index in range(8)
        for feed in feeds
    }
    edge_case_files = {
        "feed0_absent": None,
        "feed0_empty": "",
        "feed0_blank": "\r\n\n",
        "feed0_header": "a,b",
        "stray": "a\n1",
    }
    landing_files = [
        {"file_name": name, "file_text": text}
        for name, text in (duplicate_files | edge_case_files).items()
    ]
    routes = [(f"{feed}_*", feed) for feed in feeds]
    report_df = landing.landing_load_by_name(
        spark, write_tables(tmp_path, landing_files=landing_files), routes=routes
    )
    assert collect_sorted_rows(report_df) == sorted(
        [
            *((name, name.partition("_")[0], 3, 1) for name in duplicate_files),
            *(
                (name, "feed0", 0, 0)
                for name in ("feed0_empty", "feed0_blank", "feed0_header")
            ),
            ("stray", None, 0, 0),
        ]
    )
