"""Streaming jobs that ingest records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.functions.evaluation import evaluate_once
from specyard.functions.strict_json import parse_json_record
from specyard.functions.text import digest, serialize_row
from specyard.operators import responses
from specyard.operators.conform import (
    normalize,
    with_parsed_quantities,
    with_integer_year,
)
from specyard.operators.groups import newest
from specyard.operators.json_records import explode_json_arrays
from specyard.operators.validate import split_complete, split_exploded
from specyard.schemas import MODEL_YEAR_KEY, RECORD_ORDER, SPEC_COLUMNS, WEIGHTS
from specyard.sources.json_files import UNREADABLE_FILE, add_empty_files_to_batch
from specyard.streaming.job import StreamJob, cached, deduplicate_stream
from specyard.streaming.tables import AppendOnlyTable, UpsertTable


class ResponseIngest(StreamJob):
    """Deduplicate a stream of responses and append their records to the wide table.

    Failed responses and incomplete records go to ``quarantine`` with a reason.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.records = AppendOnlyTable(spark, f"{location}/records")
        self.quarantine = AppendOnlyTable(spark, f"{location}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Successful empty responses produce no records or failures, so keep them out of the deduplication state.
        filtered_df = stream.filter("NOT (status <=> 200 AND body <=> '[]')")
        renamed_df = filtered_df.selectExpr(
            "response_id",
            "make AS request_make",
            "year AS request_year",
            "status",
            "body",
        )
        return deduplicate_stream(renamed_df, "response_id")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lineage_columns = ["response_id", "request_make", "request_year", "status"]
        with cached(
            explode_json_arrays(
                batch_df, responses.successful_response_body(), lineage_columns
            )
        ) as records_df:
            valid_df, rejected_df = split_exploded(
                records_df, responses.failure_reason()
            )
            self.quarantine.append(rejected_df, batch_id)
            self.records.append(
                normalize(valid_df.select("response_id", "record_no", *SPEC_COLUMNS)),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.records.read()


class RawFileLoad(StreamJob):
    """Append records from a stream of files (``file_id``, ``content``) to the wide table, and keep a per-file ledger.

    Ledger counts are computed from the written rows, so they reconcile with ``records`` and ``quarantine``.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.records = AppendOnlyTable(spark, f"{location}/records")
        self.quarantine = AppendOnlyTable(spark, f"{location}/quarantine")
        self.ledger = AppendOnlyTable(spark, f"{location}/ledger")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._load(
                add_empty_files_to_batch(batch_df, batch_id, self.progress), batch_id
            )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            explode_json_arrays(batch_df, "content", ["file_id"])
        ) as records_df:
            valid_df, rejected_df = split_exploded(records_df, F.lit(UNREADABLE_FILE))
            quarantined_df = self.quarantine.append(rejected_df, batch_id)
            loaded_df = self.records.append(normalize(valid_df), batch_id)
            outcomes_df = (
                batch_df.selectExpr("file_id", "'seen' AS outcome")
                .union(loaded_df.selectExpr("file_id", "'loaded'"))
                .union(
                    quarantined_df.selectExpr(
                        "file_id",
                        f"if(reason = '{UNREADABLE_FILE}', 'unreadable', 'rejected')",
                    )
                )
            )
            ledger_df = outcomes_df.groupBy("file_id").agg(
                F.expr("bool_and(outcome != 'unreadable') AS readable"),
                F.expr("count_if(outcome = 'loaded') AS loaded_rows"),
                F.expr("count_if(outcome = 'rejected') AS rejected_rows"),
            )
            self.ledger.append(ledger_df, batch_id)

    def read(self) -> DataFrame:
        return self.ledger.read()


class LatestRecords(StreamJob):
    """Upsert the latest complete record per model year. Late records are processed but never overwrite newer ones."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.records = UpsertTable(
            spark, f"{location}/records", MODEL_YEAR_KEY, RECORD_ORDER
        )
        self.quarantine = AppendOnlyTable(spark, f"{location}/quarantine")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_complete(batch_df)
        self.quarantine.append(rejected_df, batch_id)
        latest_df = newest(with_integer_year(valid_df), MODEL_YEAR_KEY, RECORD_ORDER)
        self.records.merge(
            with_parsed_quantities(
                latest_df.select("record_id", "fetched_at", *SPEC_COLUMNS), WEIGHTS
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.records.read()


class DistinctRecords(StreamJob):
    """Deduplicate the records in a stream of JSON lines. The state stores each record's digest, not its text."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.records = AppendOnlyTable(spark, f"{location}/records")

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed_df = stream.select(
            evaluate_once(parse_json_record("payload", SPEC_COLUMNS)).alias("record")
        )
        records_df = parsed_df.filter("record IS NOT NULL").select("record.*")
        return deduplicate_stream(
            records_df.withColumn("digest", digest(serialize_row(SPEC_COLUMNS))),
            "digest",
        ).drop("digest")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.records.read()
