"""Queries that load or maintain a warehouse table and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.functions.numbers import parse_quantity
from specyard.functions.text import quoted
from specyard.operators.conform import (
    normalize,
    conform_to_narrow_table,
    with_integer_year,
)
from specyard.operators.groups import newest
from specyard.operators.reconcile import compare_model_years
from specyard.operators.validate import is_complete
from specyard.plans import load, maintain, replay
from specyard.queries.workspace import Workspace
from specyard.schemas import (
    MODEL_YEAR_KEY,
    NARROW_TABLE,
    RECORD_ORDER,
    REQUIRED_COLUMNS,
    SPEC_COLUMNS,
    WEIGHTS,
    WIDE_TABLE,
    TableDefinition,
)
from specyard.session import count_task_slots
from specyard.sinks.layout import compute_file_count
from specyard.sources.tables import read_table
from specyard.stages import TypedStage


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to create the wide table under the populated narrow table's name, leaving its rows and schema unchanged."""
    table = Workspace(spark, data_dir).narrow_table()
    table.create_if_absent(WIDE_TABLE)
    return table.read()


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all complete landed records to the narrow table and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.narrow_table()
    valid_df, _ = load.admit_narrow(
        workspace.read("spec_records"), workspace.quarantine
    )
    table.append(valid_df)
    return table.read()


def jdbc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the narrow table to a SQL database and read it back over parallel JDBC connections."""
    workspace = Workspace(spark, data_dir)
    table = workspace.database_table("narrow_specs")
    table.create_if_absent(NARROW_TABLE)
    table.append(workspace.read("narrow_specs"))
    return table.read()


def jdbc_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the narrow table to a SQL database, overwrite it with its distinct rows, and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.database_table("narrow_specs")
    table.create_if_absent(NARROW_TABLE)
    table.replace(workspace.read("narrow_specs"))
    table.replace(table.read().distinct())
    return table.read()


def json_lines_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized landed records to a typed stage and read them back with their types preserved."""
    workspace = Workspace(spark, data_dir)
    return _build_typed_stage(workspace, spark).read()


def _build_typed_stage(workspace: Workspace, spark: SparkSession) -> TypedStage:
    stage = TypedStage(spark, workspace.path("typed"))
    stage.write(normalize(workspace.read("spec_records").select(*SPEC_COLUMNS)))
    return stage


def load_stage_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a typed stage into a SQL database twice, overwriting the first load, and return the table.

    NaN and infinite weights that the database could not store are re-parsed from their source text columns.
    """
    workspace = Workspace(spark, data_dir)
    stage = _build_typed_stage(workspace, spark)
    table = workspace.database_table("wide_specs")
    for _ in range(2):
        load.load_typed_stage(spark, stage.location, table, workspace.quarantine)
    parsed_weights = {
        weight.figure_column: parse_quantity(weight.column, weight.unit)
        for weight in WEIGHTS
    }
    non_finite_weights = {
        name: F.when(F.abs(value) >= float("inf"), value)
        for name, value in parsed_weights.items()
    }
    return table.read().withColumns(
        {name: F.coalesce(name, value) for name, value in non_finite_weights.items()}
    )


def narrow_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw stage to the narrow table and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.narrow_table()
    load.append_raw_stage(spark, workspace.raw_stage(), table, workspace.quarantine)
    return table.read()


def profile_transform_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the wide table from the raw stage and profile each column in the raw and loaded data."""
    workspace = Workspace(spark, data_dir)
    return load.overwrite_from_raw_stage(
        spark,
        workspace.raw_stage(),
        workspace.catalog_table("wide_specs"),
        workspace.quarantine,
    )


def recreate_with_found_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate a table with a column for every JSON key in the raw stage and return it.

    To keep the output schema fixed, columns not in the wide table are concatenated as ``name=value|name|...``.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.catalog_table("all_specs")
    renamed_keys = load.recreate_from_raw_stage(
        spark, workspace.raw_stage(), table, workspace.quarantine
    ).renamed_keys
    loaded_df = table.read()
    extra_columns = sorted(
        (renamed_keys.get(name, name), name)
        for name in loaded_df.columns
        if name not in WIDE_TABLE.columns
    )
    key_value_pairs = (
        F.concat_ws("=", F.lit(key), quoted(name)) for key, name in extra_columns
    )
    return loaded_df.select(
        *WIDE_TABLE.columns, F.concat_ws("|", *key_value_pairs).alias("other_columns")
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged responses, fill missing values in quarantined records, and return each one's release status."""
    workspace = Workspace(spark, data_dir)
    table = workspace.catalog_table("wide_specs")
    replay.load_responses(workspace.read("api_responses"), table, workspace.quarantine)
    return replay.replay_quarantine(workspace.quarantine, table)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate required columns in the landed records and return the rejected records with their missing columns."""
    workspace = Workspace(spark, data_dir)
    load.load_complete_records(
        workspace.read("spec_records"),
        workspace.catalog_table("accepted"),
        workspace.quarantine,
    )
    return workspace.quarantine.read(load.STEP).select(
        "record_id", "run_id", *REQUIRED_COLUMNS, "missing_columns"
    )


def even_sorted_layout(
    spark: SparkSession, data_dir: str, file_count: int | None = None
) -> DataFrame:
    """Write the landed records evenly across files, each sorted by year, and return each record's file and row index.

    The default ``file_count`` scales with the data volume, with at least four files and at least one per task slot.
    """
    workspace = Workspace(spark, data_dir)
    records_df = with_integer_year(workspace.read("spec_records"))
    table = workspace.catalog_table(
        "laid_out",
        file_count or max(4, count_task_slots(spark), compute_file_count(records_df)),
    )
    table.create_if_absent(TableDefinition(records_df.schema, sort_by=("year",)))
    table.replace(records_df)
    metadata_columns = ("_metadata.file_name", "_metadata.row_index AS row_in_file")
    return table.read().selectExpr("record_id", "make", "year", *metadata_columns)


def widen_narrow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the wide table from the narrow table and return the result."""
    workspace = Workspace(spark, data_dir)
    wide_table = workspace.catalog_table("wide_specs")
    load.widen(workspace.narrow_table(), wide_table)
    return wide_table.read()


def bulk_load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landed records as compressed delimited files, bulk load them into the narrow table, and return it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.catalog_table("narrow_specs")
    load.export_for_bulk_load(
        workspace.read("spec_records"), workspace.path("export"), workspace.quarantine
    )
    load.bulk_load(spark, workspace.path("export"), table)
    return table.read()


def upsert_narrow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per model year into the narrow table and return every row with its merge action."""
    workspace = Workspace(spark, data_dir)
    return maintain.upsert_latest(
        workspace.read("spec_records"), workspace.narrow_table(), workspace.quarantine
    )


def append_new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the rows not already in the narrow table and return them."""
    workspace = Workspace(spark, data_dir)
    return maintain.append_new_rows(
        workspace.read("spec_records"), workspace.narrow_table(), workspace.quarantine
    )


def dedupe_narrow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the narrow table after reruns and return each distinct row with its original occurrence count."""
    return maintain.deduplicate_table(Workspace(spark, data_dir).narrow_table())


def replace_refetched_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the refetched (make, year) slices of the narrow table and return each slice's row counts."""
    workspace = Workspace(spark, data_dir)
    return maintain.replace_slices(
        workspace.read("api_responses", spread=True),
        workspace.narrow_table(),
        workspace.quarantine,
    )


def spec_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 history: every version of each model year with its validity period."""
    workspace = Workspace(spark, data_dir)
    table = workspace.catalog_table("spec_history")
    maintain.build_history(workspace.read("spec_records"), table)
    return table.read()


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the narrow table with the latest landed records, flagging missing, stale and warehouse-only rows."""
    valid_df = conform_to_narrow_table(
        read_table(spark, data_dir, "spec_records").filter(is_complete())
    )
    return compare_model_years(
        newest(valid_df, MODEL_YEAR_KEY, RECORD_ORDER),
        read_table(spark, data_dir, "narrow_specs"),
    )
