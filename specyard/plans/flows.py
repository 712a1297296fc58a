"""Pipelines from the service to the warehouse. Steps share only storage locations, so each can run independently."""

from specyard.plans.extract import ExtractPlan, extract, extract_unless_staged
from specyard.plans.load import LoadResult, append_raw_stage, load_typed_stage
from specyard.plans.transform import transform_stage
from specyard.sinks.quarantine import Quarantine
from specyard.sinks.table import Table


def append_flow(
    plan: ExtractPlan,
    raw_location: str,
    table: Table,
    quarantine: Quarantine,
    resume: bool = False,
) -> LoadResult:
    """Run a new extract, or ``resume`` an interrupted one, and append the records to the narrow table."""
    extract_result = extract(plan, raw_location, quarantine, resume)
    return append_raw_stage(
        plan.makes.sparkSession, extract_result.location, table, quarantine
    )


def overwrite_flow(
    plan: ExtractPlan,
    raw_location: str,
    typed_location: str,
    table: Table,
    quarantine: Quarantine,
    refresh: bool = False,
    resume: bool = False,
) -> LoadResult:
    """Extract or reuse the raw stage, transform it into the typed stage, and overwrite the wide table.

    Each step publishes its output atomically, so an interrupted run can always be completed by rerunning it.
    """
    spark = plan.makes.sparkSession
    extract_result = extract_unless_staged(
        plan, raw_location, quarantine, refresh, resume
    )
    transform_stage(spark, extract_result.location, typed_location, quarantine)
    return load_typed_stage(spark, typed_location, table, quarantine)
