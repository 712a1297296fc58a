"""Streaming jobs that monitor the extracts and the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.operators import responses
from specyard.operators.groups import with_group_aggregates
from specyard.operators.json_records import explode_json_entries
from specyard.schemas import REQUEST_KEY, RESPONSE_ORDER, SPEC_COLUMNS
from specyard.streaming.job import StreamJob, cached, deduplicate_stream
from specyard.streaming.tables import UpsertTable


class RequestHealth(StreamJob):
    """Aggregate request, failure, throttling, timeout and record counts and mean latency per five-minute window."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.windows = UpsertTable(spark, f"{location}/windows", ["window_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        metrics_df = stream.select(
            *RESPONSE_ORDER,
            "status",
            "elapsed_ms",
            responses.record_count().alias("records"),
        )
        return (
            deduplicate_stream(metrics_df, "response_id")
            .groupBy(
                F.window("requested_at", "5 minutes")["start"].alias("window_start")
            )
            .agg(
                F.expr("count(1) AS requests"),
                F.expr("count_if(records IS NULL) AS failed"),
                F.expr("count_if(status = 429) AS throttled"),
                F.expr("count_if(status IS NULL) AS timeouts"),
                F.expr("coalesce(sum(records), 0) AS record_count"),
                F.avg("elapsed_ms").alias("avg_elapsed_ms"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.windows.read()


class OpenFailures(StreamJob):
    """Maintain a retry list of (make, year) pairs with failed requests since their last successful response.

    A late success resolves only the failures that precede it, so every open failure must be retained. Their number
    per pair is unbounded, which rules out one state entry per pair. They are stored as table rows instead, along with
    the pair's last success. Redeliveries are harmless: each either duplicates a stored row or predates that success.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.remembered = UpsertTable(
            spark, f"{location}/remembered", ["response_id"], keep="matters"
        )
        self.pairs = UpsertTable(
            spark, f"{location}/pairs", REQUEST_KEY, keep="open_failures > 0"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_success = responses.record_count().isNotNull()
        responses_df = batch_df.select(
            *REQUEST_KEY, *RESPONSE_ORDER, "status", is_success.alias("good")
        )
        if batch_id > 0:
            previous_df = self.remembered.read(
                before=batch_id, among=batch_df.select(*REQUEST_KEY).distinct()
            )
            responses_df = responses_df.unionByName(previous_df.drop("matters"))

        sort_key = F.struct(*RESPONSE_ORDER)
        with cached(responses_df.distinct()) as distinct_df:
            last_success_agg = (F.max, F.when(F.col("good"), sort_key))
            flagged_df = (
                with_group_aggregates(
                    distinct_df, REQUEST_KEY, "response_id", last_good=last_success_agg
                )
                .withColumn(
                    "matters", F.isnull("last_good") | (sort_key >= F.col("last_good"))
                )
                .drop("last_good")
            )
            is_open = F.expr("matters AND NOT good")
            summary_df = flagged_df.groupBy(*REQUEST_KEY).agg(
                F.count_if(is_open).alias("open_failures"),
                F.min(F.when(is_open, F.col("requested_at"))).alias("failing_since"),
                F.max_by("status", sort_key).alias("last_status"),
            )
            self.remembered.merge(flagged_df, batch_id)
            self.pairs.merge(summary_df, batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read()


class KeyRegistry(StreamJob):
    """Track each top-level key and value type in a stream of JSON lines, with counts and first and last seen times."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.keys = UpsertTable(spark, f"{location}/keys", ["key_name", "value_kind"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines_df = deduplicate_stream(
            stream.select("line_id", "fetched_at", "payload"), "line_id"
        )
        return (
            explode_json_entries(lines_df, "payload", keep=["fetched_at"])
            .filter("key_name IS NOT NULL")
            .groupBy("key_name", "value_kind")
            .agg(
                F.col("key_name").isin(*SPEC_COLUMNS).alias("is_declared"),
                F.expr("count(1) AS line_count"),
                F.min("fetched_at").alias("first_seen_at"),
                F.max("fetched_at").alias("last_seen_at"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.keys.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.keys.read()
