"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "claims": """
        claim_id bigint, account string,
        service_date string, filed_date string, batch_date string, last_payment_date string, paid_date string,
        charge string, units string, expected string, allowed string,
        total_payments double, due_patient double, due_insurance double,
        payment_1 double, payment_2 double, payment_3 double, payment_last double,
        secondary_code string, cpt_code string, primary_carrier string, secondary_carrier string,
        claim_class string, provider string, referrer string, location_id string, provider_category string
    """,
    "pay_hours": """
        first_name string, last_name string, period_start date, location_id string, pay_code string,
        scheduled_hours double, hours_rounded double
    """,
    "staff_bonus": "first_name string, last_name string, bonus double",
    "facility_bonus": """
        full_name string, facility string, bonus_type string, effective_date date, total_amount double
    """,
    "shifts": """
        shift_id bigint, first_name string, last_name string, location_id string, task_name string,
        shift_start_date date, shift_start_time string, shift_end_date date, shift_end_time string,
        scheduled_hours double, pay_code string
    """,
    "patient_cases": """
        case_id bigint, service_date date, facility string, patient string,
        provider string, provider_2 string, start_time string, end_time string, worked_hours double,
        provider_type string, surgeon string, file_name string, page_count bigint, notes string
    """,
    "payment_events": """
        message_id bigint, claim_id bigint, account string, carrier string,
        posted_at timestamp_ntz, enqueued_at timestamp_ntz, amount decimal(12,2), body string
    """,
    "staff": """
        staff_id bigint, first_name string, last_name string,
        department string, location_id string, job_title string, salary decimal(12,2),
        manager_id bigint, hired_on date, email string, phone string,
        languages array<string>, cleared_sites array<string>,
        address struct<street: string, city: string, postcode: string>
    """,
    "staff_changes": """
        change_seq bigint, staff_id bigint, op string, changed_at timestamp_ntz, captured_at timestamp_ntz,
        department string, location_id string, job_title string, salary decimal(12,2)
    """,
    "landing_files": "file_name string, arrived_at timestamp_ntz, declared_rows bigint, file_text string",
    "facilities": "location_id string, facility_name string, market string, facility_type string",
    "fee_schedule": "cpt_code string, procedure_name string, category string, list_price decimal(12,2)",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
