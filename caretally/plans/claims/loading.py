"""Load the raw claims extract into typed, deduplicated and aggregated tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from caretally.functions.numeric import count_true, total
from caretally.functions.temporal import month_key, parse_date, parse_timestamp
from caretally.operators.cleaning import blanks_to_null
from caretally.operators.quality import split_rejects
from caretally.operators.ranking import get_latest_records
from caretally.operators.sets import union_with_label
from caretally.plans.claims.columns import (
    days_after_service,
    is_open,
    cast_claims,
    typed_columns,
)
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.csv_files import read_extract
from caretally.sources.parquet import write_partitioned, write_table
from caretally.sources.steps import ResumableSteps
from caretally.sources.tables import SCHEMAS, read_table

SERVICE_KEY_COLUMNS = ("account", "service_date", "cpt_code", "provider")

_SOURCE_SCHEMA = "name string, folder string, headers map<string, string>, date_formats array<string>"


class ClaimSource(NamedTuple):
    """Configuration for a CSV source: its folder, header-to-column mapping and date formats."""

    name: str
    folder: str
    headers: Mapping[str, str] | None
    date_formats: Sequence[str]


def load_claims_extract(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    headers: Mapping[str, str] | None = None,
    other_date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load a folder of spreadsheet exports into the typed ``claims`` table.

    ``headers`` maps source header names to claim columns. Dates are parsed as ``yyyy-MM-dd``, ``MM/dd/yyyy`` or
    one of the ``other_date_formats``. ``unparsed_fields`` counts each claim's non-blank date and numeric values that
    failed to parse.
    """
    claims = _read_typed_extract(
        spark,
        export_dir,
        headers,
        partial(parse_date, other_formats=other_date_formats),
    )
    return write_table(
        claims,
        f"{resolve_output_folder(spark, 'load_claims_extract', output_dir)}/claims",
    )


def load_claim_sources(
    spark: SparkSession,
    sources: Sequence[ClaimSource] | str,
    output_dir: str | None = None,
) -> DataFrame:
    """Union exports from sources with different headers and date formats into one typed ``claims`` table.

    ``sources`` may also be the path to a JSON array of objects with the fields of :class:`ClaimSource`. Dates keep
    their time of day and are parsed only with their own source's formats, so 03/04 can be March in one source and
    April in another. All headers are validated before anything is written.
    """
    if isinstance(sources, str):
        config_df = spark.read.json(
            sources, _SOURCE_SCHEMA, multiLine=True, mode="FAILFAST"
        )
        sources = [ClaimSource(*row) for row in config_df.collect()]
    if not sources or len({source.name for source in sources}) < len(sources):
        raise ValueError(
            "The configuration needs at least one source, and a different name for each."
        )
    extracts = {
        name: _read_typed_extract(
            spark, folder, headers, partial(parse_timestamp, formats=date_formats)
        )
        for name, folder, headers, date_formats in sources
    }
    claims = union_with_label(extracts, "source")
    reordered = claims.select("claim_id", *claims.drop("claim_id").columns)
    return write_table(
        reordered,
        f"{resolve_output_folder(spark, 'load_claim_sources', output_dir)}/claims",
    )


def deduplicate_rebilled_claims(claims: DataFrame) -> DataFrame:
    """Return the latest record for each billed service, unchanged, with the original record count in ``copies``."""
    parsed = claims.withColumnRenamed("service_date", "service_text").withColumn(
        "service_date", parse_date("service_text")
    )
    latest = get_latest_records(
        parsed, SERVICE_KEY_COLUMNS, ["claim_id"], copies="copies"
    )
    return latest.withColumn("service_date", col("service_text")).select(
        *claims.columns, "copies"
    )


def claims_remove_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate services that were billed more than once, keeping the latest record for each."""
    folder = resolve_output_folder(spark, "claims_remove_duplicates", output_dir)
    deduplicated = write_table(
        deduplicate_rebilled_claims(read_table(spark, data_dir, "claims")),
        f"{folder}/claims",
    )
    return cast_claims(deduplicated).select(
        "claim_id", *SERVICE_KEY_COLUMNS, "total_payments", "copies"
    )


def validate_claims(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw claims into valid and rejected records, listing the failed checks in ``reasons``."""
    cast_exprs = typed_columns()
    reject_conditions = {
        "no_account": col("account").isNull(),
        "bad_service_date": cast_exprs["service_date"].isNull(),
        "bad_charge": cast_exprs["charge"].isNull(),
    }
    return split_rejects(bronze, reject_conditions)


def build_silver_claims(valid_claims: DataFrame) -> DataFrame:
    """Cast claims, deduplicate by service and charge, and add the service ``month`` and a ``copies`` count."""
    latest = get_latest_records(
        cast_claims(valid_claims),
        [*SERVICE_KEY_COLUMNS, "charge"],
        ["claim_id"],
        copies="copies",
    )
    return latest.withColumn("month", month_key("service_date"))


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate claim counts, charges, payments and mean days to payment by service month and carrier."""
    return silver.groupBy("month", "primary_carrier").agg(
        count("*").alias("claim_count"),
        count_if(is_open()).alias("open_count"),
        total("charge").alias("charges"),
        total("total_payments").alias("payments"),
        avg(days_after_service("paid_date")).alias("mean_days_to_paid"),
    )


def claims_layered_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw claims through the bronze, silver and gold layers to produce monthly revenue per carrier.

    Each layer reads the previous layer's stored output, and an interrupted run resumes at the first incomplete layer.
    Claims that fail validation are written to ``quarantine``.
    """
    folder = resolve_output_folder(spark, "claims_layered_load", output_dir)
    layers = ResumableSteps(spark, folder, ["bronze", "quarantine", "silver", "gold"])
    valid, rejected = validate_claims(
        layers.store("bronze", read_table(spark, data_dir, "claims"))
    )
    layers.store("quarantine", rejected)
    write_by_month = partial(write_partitioned, partition="month", row_key="claim_id")
    silver = layers.store("silver", build_silver_claims(valid), write=write_by_month)
    return layers.store("gold", monthly_revenue(silver))


def _read_typed_extract(
    spark: SparkSession,
    folder: str,
    headers: Mapping[str, str] | None,
    date_parser: Callable[[str], Column],
) -> DataFrame:
    extract = blanks_to_null(read_extract(spark, folder, SCHEMAS["claims"], headers))
    cast_exprs = typed_columns(date_parser)
    unparsed_count = count_true(
        col(name).isNotNull() & parsed.isNull() for name, parsed in cast_exprs.items()
    )
    return extract.withColumns(cast_exprs | {"unparsed_fields": unparsed_count})
