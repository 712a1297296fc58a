"""Load logged responses and replay quarantined records into the wide table.

The wide table has no unique key to deduplicate on. A replay therefore first checkpoints its decisions, including the
number of existing table rows identical to each released record. It then appends only the missing copies and finally
overwrites the quarantine. An interrupted replay can be rerun without losing records or loading them twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.functions.numbers import cast_integer
from specyard.functions.text import digest, serialize_row
from specyard.operators import validate
from specyard.operators.conform import normalize, with_integer_year
from specyard.operators.groups import top_n_per_group, skew_join
from specyard.operators.ordered import OrderedGroups, position
from specyard.operators.responses import flatten_responses
from specyard.plans.load import STEP, LoadResult, admit
from specyard.schemas import REQUIRED_COLUMNS, SPEC_COLUMNS, WIDE_TABLE
from specyard.sinks.quarantine import Quarantine
from specyard.sinks.table import Table
from specyard.storage.scratch import materialize, materialize_with_count
from specyard.storage.versions import VersionedFolder

_RECORD_KEY = ("response_id", "record_no")


def load_responses(
    log_df: DataFrame, table: Table, quarantine: Quarantine
) -> LoadResult:
    """Overwrite the wide table with a log's complete records. Quarantine the rest with their request parameters."""
    valid_df, quarantined_count = admit(
        materialize(flatten_responses(log_df)), quarantine
    )
    normalized_df = normalize(valid_df, quarantine.strict)
    table.create_if_absent(WIDE_TABLE)
    return LoadResult(table.replace(normalized_df), quarantined_count)


def replay_quarantine(quarantine: Quarantine, table: Table) -> DataFrame:
    """Impute missing values in records quarantined by :func:`load_responses` and append those that become complete.

    A missing make or year comes from the request; a missing type is the table's most frequent for that make and model.
    Returns each replayed record's key in the log, its required columns and a ``released`` flag.
    """
    spark = quarantine.spark
    quarantine_version = quarantine.version(STEP)
    completed_replay_id = quarantine_version.facts.get("left_by_replay_of")
    checkpoint = VersionedFolder(
        spark,
        f"{quarantine.location}/replays/{completed_replay_id or quarantine_version.name}",
    )
    if checkpoint.current() is None:
        imputed_df = materialize(
            _get_completed_records(quarantine.read(STEP), table.read())
        )
        with checkpoint.publish() as version:
            _with_stored_count(imputed_df, table.read(), "held_before").write.parquet(
                version.folder
            )
    decisions_df = spark.read.parquet(checkpoint.require_current().folder)

    if not completed_replay_id:
        table.append(
            normalize(
                _exclude_already_appended(decisions_df.filter("released"), table.read())
            )
        )
        remaining_df = decisions_df.filter("NOT released").drop(
            "released", "content", "held_before"
        )
        rejected_df = remaining_df.withColumn("reason", validate.missing_reason())
        quarantine.put(STEP, rejected_df, left_by_replay_of=quarantine_version.name)
    return with_integer_year(decisions_df).select(
        *_RECORD_KEY, *REQUIRED_COLUMNS, "released"
    )


def _content_hash() -> Column:
    return digest(serialize_row(SPEC_COLUMNS)).alias("content")


def _get_completed_records(records_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    year = F.when(
        cast_integer("year").isNull(), F.col("request_year").cast("string")
    ).otherwise(F.col("year"))
    filled_df = records_df.withColumns(
        {"make": F.coalesce("make", "request_make"), "year": year}
    )
    type_counts_df = valid_df.groupBy(
        "make", "model", F.col("type").alias("usual_type")
    ).count()
    type_mode_df = top_n_per_group(
        type_counts_df, ["make", "model"], [F.desc("count"), "usual_type"], 1
    ).drop("count", "place")
    joined_df = skew_join(
        filled_df,
        materialize(type_mode_df),
        ["make", "model"],
        F.struct(*_RECORD_KEY),
        "left",
    )
    imputed_df = joined_df.withColumn("type", F.coalesce("type", "usual_type")).select(
        *records_df.columns
    )
    uncast_row = F.struct("*", validate.is_complete().alias("released"))
    return with_integer_year(imputed_df.withColumn("as_text", uncast_row)).select(
        "as_text.*", _content_hash()
    )


def _with_stored_count(
    records_df: DataFrame, stored_df: DataFrame, count_column: str
) -> DataFrame:
    """Add ``count_column`` with the number of rows in ``stored_df`` that match each record's content hash."""
    counts_df = stored_df.groupBy(_content_hash()).agg(F.count("*").alias(count_column))
    matched_df = materialize(
        counts_df.join(records_df.select("content").distinct(), "content")
    )
    return skew_join(
        records_df, matched_df, ["content"], F.struct(*_RECORD_KEY), "left"
    ).fillna({count_column: 0})


def _exclude_already_appended(
    released_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the released records, excluding the copies already appended by an interrupted replay."""
    counted_df, row_count = materialize_with_count(
        _with_stored_count(released_df, stored_df, "held_now")
    )
    numbered_df = OrderedGroups(
        counted_df, ["content"], _RECORD_KEY, row_count
    ).annotate(counted_df, copy_no=position())
    return numbered_df.filter("copy_no > held_now - held_before")
