"""Tests for the outputs, validation and data skipping of the claims and case jobs."""

import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from pyspark.sql.types import StructType

from caretally.operators import cube
from caretally.operators.quality import DataQualityError, RowRule
from caretally.operators.sets import differing_rows, fingerprint
from caretally.plans import cases, claims
from caretally.plans.claims import storage
from caretally.plans.claims.loading import ClaimSource
from caretally.plans.claims.receivables import AgingBucket
from caretally.sources.csv_files import HeaderError
from caretally.sources.parquet import replacing_writer
from caretally.sources.tables import SCHEMAS
from tests.support import (
    get_data_file_mtimes,
    get_executed_plan,
    collect_sorted_rows,
    get_sample_dir,
    stopping_at,
    write_tables,
)


def test_layered_load_resumes_after_failure_and_reconciles_row_counts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "silver"):
        claims.claims_layered_load(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_data_file_mtimes(tmp_path)
    claims.claims_layered_load(spark, awkward_dir, str(tmp_path))
    assert (
        mtimes_before and mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    )

    bronze_df, quarantine_df, silver_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("bronze", "quarantine", "silver")
    )
    assert (
        bronze_df.count()
        == quarantine_df.count() + silver_df.agg(F.sum("copies")).first()[0]
    )
    assert quarantine_df.where(size("reasons") == 0).isEmpty()
    assert (tmp_path / "silver" / "month=2024-03").is_dir()


def test_layered_load_rerun_processes_new_input(spark, tmp_path):
    for day in ("2024-01-05", "2024-02-05"):
        claim = {"claim_id": 1, "account": "A1", "service_date": day, "charge": "10"}
        gold_df = claims.claims_layered_load(
            spark, write_tables(tmp_path / day, claims=[claim]), str(tmp_path)
        )
    assert collect_sorted_rows(gold_df, "month", "charges") == [("2024-02", 10)]


def test_deduplication_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = claims.claims_remove_duplicates(spark, awkward_dir, str(tmp_path))
    spark.read.parquet(str(tmp_path / "claims")).write.parquet(
        str(tmp_path / "again" / "claims.parquet")
    )
    second_df = claims.claims_remove_duplicates(spark, str(tmp_path / "again"))
    assert collect_sorted_rows(second_df, "claim_id", "copies") == [
        (claim_id, 1) for (claim_id,) in collect_sorted_rows(first_df, "claim_id")
    ]


def test_failed_quality_rule_blocks_publishing(spark, awkward_dir, tmp_path):
    with pytest.raises(DataQualityError, match="account_null"):
        claims.claims_quality_checks(spark, awkward_dir, str(tmp_path))
    assert (
        get_data_file_mtimes(tmp_path / "quality_report")
        and not (tmp_path / "claims").exists()
    )
    claims.claims_quality_checks(
        spark,
        awkward_dir,
        str(tmp_path),
        [RowRule("no_id", "claims", "claim_id IS NULL")],
    )
    assert get_data_file_mtimes(tmp_path / "claims")


def test_fingerprint_and_row_diff_detect_value_shifted_between_columns(table):
    original_df, shifted_df = (
        table([row, ("x", "y")], "a string, b string")
        for row in (("v", None), (None, "v"))
    )
    assert (
        fingerprint(original_df.repartition(2))
        == fingerprint(original_df)
        != fingerprint(shifted_df)
    )
    assert differing_rows(original_df, shifted_df) == 2


def test_format_conversion_scans_once_to_write_and_once_to_aggregate_each_copy(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def instrument_reader(read):
        def instrumented_read(*args, **kwargs):
            df = read(*args, **kwargs)
            return (
                df.mapInArrow(count_rows, df.schema) if "claim_id" in df.columns else df
            )

        return instrumented_read

    for name in ("parquet", "load"):
        monkeypatch.setattr(
            DataFrameReader, name, instrument_reader(getattr(DataFrameReader, name))
        )
    data_dir = write_tables(tmp_path, claims=[{"claim_id": i} for i in range(10)])
    assert (
        collect_sorted_rows(
            claims.claims_format_conversion(spark, data_dir),
            "row_count",
            "differing_rows",
        )
        == [(10, 0)] * 4
    )
    assert rows_read.value == 2 * 4 * 10


EDGE_CASE_CLAIMS = [
    *[{"claim_id": 1, "account": "A1", "total_payments": 2.5}] * 2,
    {"claim_id": 1, "account": "a1 ", "total_payments": float("nan")},
    {"claim_id": 2, "account": ""},
    {},
]


@pytest.mark.parametrize(
    ("rows", "totals"), [(EDGE_CASE_CLAIMS, (5, 3, 5, 0)), ([], (0, 0, 0, 0))]
)
def test_format_conversion_is_lossless_for_edge_case_and_empty_tables(
    spark, tmp_path, rows, totals
):
    report_df = claims.claims_format_conversion(
        spark, write_tables(tmp_path, claims=rows)
    )
    assert (
        collect_sorted_rows(
            report_df, "row_count", "account_count", "payments", "differing_rows"
        )
        == [totals] * 4
    )


def test_format_conversion_handles_table_without_data_files(spark, tmp_path):
    (tmp_path / "claims.parquet").mkdir()
    report_df = claims.claims_format_conversion(spark, str(tmp_path))
    assert (
        collect_sorted_rows(
            report_df, "row_count", "account_count", "payments", "differing_rows"
        )
        == [(0, 0, 0, 0)] * 4
    )


@pytest.mark.parametrize("damaged", ["snappy", "zlib"])
def test_format_conversion_reports_actual_totals_for_copy_with_missing_rows(
    spark, tmp_path, monkeypatch, damaged
):
    def lossy_writer(df, path):
        return replacing_writer(
            df.where("claim_id IS DISTINCT FROM 1") if path.endswith(damaged) else df,
            path,
        )

    monkeypatch.setattr(storage, "replacing_writer", lossy_writer)
    formats = [("parquet", "snappy"), ("orc", "zlib")]
    report_df = claims.claims_format_conversion(
        spark, write_tables(tmp_path, claims=EDGE_CASE_CLAIMS), formats=formats
    )
    assert collect_sorted_rows(
        report_df, "codec", "row_count", "payments", "differing_rows"
    ) == [
        (codec, 2, 0, 3) if codec == damaged else (codec, 5, 5, 0)
        for _, codec in formats
    ]


def test_bucketed_join_avoids_shuffle(spark, tmp_path):
    result_df = claims.claims_bucketed_reconciliation(
        spark, get_sample_dir("sf0.001"), str(tmp_path), buckets=5
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_hot_key_messages_are_preaggregated_before_bucketed_join(spark, tmp_path):
    messages = [
        {"message_id": i, "claim_id": 1, "amount": Decimal(2)} for i in range(500)
    ]
    data_dir = write_tables(
        tmp_path,
        claims=[{"claim_id": 1, "total_payments": 1000}],
        payment_events=messages,
    )
    result_df = claims.claims_bucketed_reconciliation(spark, data_dir)
    assert get_executed_plan(result_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(result_df, "message_count", "balanced") == [(500, True)]


def test_unpivot_scan_prunes_unused_columns(spark):
    plan = get_executed_plan(
        claims.claim_payments_unpivot(spark, get_sample_dir("sf0.001"))
    )
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == [
        "claim_id",
        "account",
        "payment_1",
        "payment_2",
        "payment_3",
        "payment_last",
    ]


def test_rebalancing_removes_hot_key_skew(spark, tmp_path):
    rows = [
        {"claim_id": i, "account": f"A{i}" if i < 2000 else "hot"} for i in range(4000)
    ]
    balance_df = claims.claims_partition_balance(
        spark, write_tables(tmp_path, claims=rows), partitions=8
    )
    layout_stats_df = balance_df.groupBy("layout").agg(
        F.sum("claim_count").alias("claims"), F.max("share").alias("largest")
    )
    stats_by_layout = {row.layout: row for row in layout_stats_df.collect()}
    assert [row.claims for row in stats_by_layout.values()] == [4000] * 3
    assert (
        stats_by_layout["by_account"].largest
        > 0.5
        > 0.25
        > stats_by_layout["rebalanced"].largest
    )


def test_receivables_aging_uses_custom_as_of_date_and_buckets(spark, tmp_path):
    rows = [
        {"claim_id": day, "service_date": f"2024-01-{day:02}", "due_patient": 1}
        for day in (1, 9, 10, 11)
    ]
    aging_buckets = [AgingBucket("new", 0, 1), AgingBucket("any", 0, None)]
    aging_df = claims.receivables_aging(
        spark, write_tables(tmp_path, claims=rows), "2024-01-10", aging_buckets
    )
    assert collect_sorted_rows(aging_df, "band", "claim_count") == [
        ("any", 1),
        ("new", 2),
        ("unknown", 1),
    ]


def test_equal_means_tie_despite_floating_point_error(spark, tmp_path):
    payments = [
        ("B", 0.1),
        ("B", 0.2),
        ("A", 0.15),
        ("C", 0.15),
        ("C", 0.15),
        ("C", 0.16),
    ]
    rows = [
        {"claim_id": i, "cpt_code": code, "total_payments": amount}
        for i, (code, amount) in enumerate(payments)
    ]
    procedures = [{"cpt_code": code, "procedure_name": code} for code in "ABC"]
    ranked_df = claims.top_procedures_per_category(
        spark, write_tables(tmp_path, claims=rows, fee_schedule=procedures)
    )
    assert collect_sorted_rows(ranked_df, "place", "cpt_code") == [
        (1, "C"),
        (2, "A"),
        (3, "B"),
    ]


def test_zorder_enables_file_skipping_on_either_column(spark, tmp_path):
    cases.cases_zorder_layout(spark, get_sample_dir("sf0.01"), str(tmp_path), files=64)
    report = {
        row.probe: row
        for row in spark.read.parquet(str(tmp_path / "probe_skipping")).collect()
    }
    assert report["all"][1:] == (64, 0)
    assert (
        32
        < min(report["march"].skippable_files, report["long"].skippable_files)
        < report["both"].skippable_files
    )


def test_mean_revenue_includes_amounts_that_overflow_decimal(spark, tmp_path):
    payments = [
        ("A", 1e27),
        ("A", 2.0),
        ("B", 3.0),
        ("C", -1e300),
        ("D", 1e20),
        ("D", -1e20),
        ("D", 12.0),
    ]
    rows = [
        {"claim_id": i, "cpt_code": code, "total_payments": amount}
        for i, (code, amount) in enumerate(payments)
    ]
    procedures = [{"cpt_code": code, "procedure_name": code} for code in "ABCD"]
    ranked_df = claims.top_procedures_per_category(
        spark, write_tables(tmp_path, claims=rows, fee_schedule=procedures)
    )
    assert collect_sorted_rows(ranked_df, "place", "mean_revenue") == [
        (1, 5e26),
        (2, 4),
        (3, 3),
        (4, -1e300),
    ]


def test_failed_second_run_resumes_from_its_first_incomplete_layer(
    spark, tmp_path, monkeypatch
):
    january_dir, february_dir = (
        write_tables(
            tmp_path / day,
            claims=[
                {"claim_id": 1, "account": "A1", "service_date": day, "charge": "10"}
            ],
        )
        for day in ("2024-01-05", "2024-02-05")
    )
    claims.claims_layered_load(spark, january_dir, str(tmp_path))
    with stopping_at(monkeypatch, "silver"):
        claims.claims_layered_load(spark, february_dir, str(tmp_path))
    bronze_mtimes = get_data_file_mtimes(tmp_path / "bronze")
    assert collect_sorted_rows(
        claims.claims_layered_load(spark, february_dir, str(tmp_path)), "month"
    ) == [("2024-02",)]
    assert get_data_file_mtimes(tmp_path / "bronze") == bronze_mtimes


SHEET_HEADERS = {
    "ACCOUNT #": "account",
    "Date of Service": "service_date",
    "CHARGE $": "charge",
}


def write_spreadsheet(directory, claim_id, service_date):
    record = dict.fromkeys(StructType.fromDDL(SCHEMAS["claims"]).names, "") | {
        "claim_id": str(claim_id)
    }
    for name in SHEET_HEADERS.values():
        del record[name]
    record |= {" ACCOUNT # ": "A1", "Date of Service": service_date, "CHARGE $": "10"}
    directory.mkdir()
    (directory / "export.csv").write_text(
        f"{','.join(record)}\n{','.join(record.values())}\n"
    )
    return str(directory)


def test_loads_extract_with_custom_headers_and_date_format(spark, tmp_path):
    export_dir = write_spreadsheet(tmp_path / "export", 1, "2024-03-01 00:00:00")
    loaded_df = claims.load_claims_extract(
        spark, export_dir, None, SHEET_HEADERS, ["yyyy-MM-dd HH:mm:ss"]
    )
    assert collect_sorted_rows(
        loaded_df, "account", "service_date", "charge", "unparsed_fields"
    ) == [("A1", date(2024, 3, 1), 10, 0)]
    with pytest.raises(HeaderError, match="lacks .* PAID"):
        claims.load_claims_extract(
            spark, export_dir, headers=SHEET_HEADERS | {"PAID": "paid_date"}
        )


def test_parses_dates_with_per_source_formats(spark, tmp_path):
    date_formats = {"east": "MM/dd/yyyy", "west": "dd/MM/yyyy", "north": "yyyy-MM-dd"}
    sources = [
        ClaimSource(
            name,
            write_spreadsheet(tmp_path / name, claim_id, "03/04/2024"),
            SHEET_HEADERS,
            [date_formats[name]],
        )._asdict()
        for claim_id, name in enumerate(date_formats)
    ]
    (tmp_path / "sources.json").write_text(json.dumps(sources, indent=1))
    for _ in range(2):
        loaded_df = claims.load_claim_sources(
            spark, str(tmp_path / "sources.json"), str(tmp_path)
        )
    assert collect_sorted_rows(
        loaded_df, "claim_id", "source", "service_date", "unparsed_fields"
    ) == [
        (0, "east", datetime(2024, 3, 4), 0),
        (1, "west", datetime(2024, 4, 3), 0),
        (2, "north", None, 1),
    ]


@pytest.mark.parametrize(("accounts", "tasks"), [(100, 8), (300, 24)])
def test_cube_partition_count_scales_with_account_count(
    spark, tmp_path, monkeypatch, accounts, tasks
):
    monkeypatch.setattr(cube, "COPIES_PER_TASK", 100, raising=False)
    rows = [
        {"claim_id": i, "account": f"A{i // 2}", "total_payments": 1.0}
        for i in range(2 * accounts)
    ]
    cube_df = claims.claims_cube(spark, write_tables(tmp_path, claims=rows))
    assert collect_sorted_rows(cube_df) == [
        (grouping_id, None, None, None, 2 * accounts, accounts, 2 * accounts)
        for grouping_id in range(8)
    ]
    assert re.search(
        rf"hashpartitioning\(account#\d+, {tasks}\), REPARTITION_BY_NUM",
        get_executed_plan(cube_df),
    )
