"""Ingestion of files and API pages from upstream systems."""

from caretally.plans.landing.coverage import coverage_api_load
from caretally.plans.landing.feeds import (
    awards_malformed_records,
    hours_schema_evolution,
    hours_schema_validation,
    landing_schema_inference,
    load_award_files,
)
from caretally.plans.landing.intake import (
    landing_file_manifest,
    landing_load_by_name,
    load_landing_folder,
)
from caretally.plans.landing.logs import transfer_log_archive

__all__ = [
    "awards_malformed_records",
    "coverage_api_load",
    "hours_schema_evolution",
    "hours_schema_validation",
    "landing_file_manifest",
    "landing_load_by_name",
    "landing_schema_inference",
    "load_award_files",
    "load_landing_folder",
    "transfer_log_archive",
]
