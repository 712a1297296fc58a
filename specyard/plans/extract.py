"""Extract job: request every make and year from the service and publish the records as a raw stage.

Requests consume quota, and Spark recomputes any result that is not persisted, so responses are written to a journal
next to the stage before downstream processing. The journal also acts as a checkpoint: a resumed run requests only the
pairs without a successful response. A refresh starts a new journal, so it never publishes an abandoned run's responses.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from specyard.functions.evaluation import evaluate_once
from specyard.functions.strict_json import json_record_texts
from specyard.operators import responses
from specyard.schemas import REQUEST_KEY
from specyard.sinks.json_files import RECORDS_PER_FILE
from specyard.sinks.quarantine import Quarantine
from specyard.sources.service import Service
from specyard.stages import RawStage
from specyard.storage import files
from specyard.storage.versions import Version

STEP = "extract"


@dataclass(frozen=True)
class ExtractPlan:
    """Service and request configuration for an extract.

    ``makes`` must have a ``make`` column. ``years_per_pass`` checkpoints responses after each batch of that many years,
    limiting the work lost on interruption. ``quota`` caps the number of requests per run, including retries.
    """

    makes: DataFrame
    service: Service
    years: Iterable[int] = responses.MODEL_YEARS
    years_per_pass: int | None = None
    quota: int | None = None
    records_per_file: int = RECORDS_PER_FILE


@dataclass(frozen=True)
class ExtractResult:
    location: str
    cache_hit: bool
    requests: int
    failed_requests: int
    stage: RawStage = field(repr=False)
    version: Version = field(repr=False)

    @cached_property
    def staged_records(self) -> int:
        """Number of records in the stage version this run published or reused, counted from its files."""
        return self.stage.count_records(self.version)


class ResponseJournal:
    """Stores the responses for the next version of a raw stage, partitioned by pass.

    With ``resume``, reopens the latest journal since the stage was last published, if any. Otherwise starts a new one.
    """

    SCHEMA = (
        "make string, year int, status int, body string, attempts int, cut_short boolean, records array<string>,"
        " record_count int, pass_no int"
    )

    def __init__(self, stage: RawStage, resume: bool = True):
        stage.versions.claim()
        version = stage.versions.current()
        self._spark = stage.spark
        journals_dir = (
            f"{stage.location}/journals/after-{version.name if version else 'nothing'}"
        )
        latest_id = max(
            map(int, files.list_names(self._spark, journals_dir)), default=0
        )
        self._folder = (
            f"{journals_dir}/{latest_id if latest_id and resume else latest_id + 1}"
        )
        files.make_folder(self._spark, self._folder)

    def last_pass(self) -> int:
        """Return the latest pass number (1-based), or 0 if there are no passes yet."""
        partition_names = files.list_names(self._spark, self._folder)
        return max(
            (int(name.removeprefix("pass_no=")) for name in partition_names), default=0
        )

    def read(self) -> DataFrame:
        """Read all passes. Successful responses have ``records`` and ``record_count``; failures retain ``body``."""
        return self._spark.read.schema(self.SCHEMA).parquet(self._folder)

    def good_answers(self) -> DataFrame:
        """Return successful responses: at most one per make and year, since these are never requested again."""
        return self.read().filter("record_count IS NOT NULL")

    def add_pass(self, responses_df: DataFrame) -> dict[str, int]:
        """Parse and write responses as a new pass. Return the ``requests``, ``attempts`` and ``cut_short`` counts."""
        observation = Observation()
        parsed_df = responses_df.withColumn(
            "records",
            evaluate_once(json_record_texts(responses.successful_response_body())),
        )
        failed_body = F.when(F.isnull("records"), F.col("body"))
        entries_df = parsed_df.withColumns(
            {"record_count": F.array_size("records"), "body": failed_body}
        )
        metrics = (
            "count(1) AS requests",
            "coalesce(sum(attempts), 0) AS attempts",
            "sum(int(cut_short)) cut_short",
        )
        entries_df.observe(observation, *map(F.expr, metrics)).write.parquet(
            f"{self._folder}/pass_no={self.last_pass() + 1}"
        )
        return observation.get


def fetch_pending_responses(
    plan: ExtractPlan, journal: ResponseJournal
) -> tuple[int, DataFrame]:
    """Fetch each planned make and year without a successful response. Return the request count and the failures.

    Requests marked ``cut_short`` are retried in additional passes while quota remains. Does not publish the stage.
    """
    years = sorted(set(plan.years))
    prior_pass_count = journal.last_pass()
    retried_passes = []
    request_count = 0
    quota = plan.quota
    for pass_years in batched(years, plan.years_per_pass or max(1, len(years))):
        pending_df = responses.build_parameter_grid(plan.makes, pass_years)
        if prior_pass_count:
            pending_df = pending_df.join(
                journal.good_answers(), list(REQUEST_KEY), "left_anti"
            )
        metrics = journal.add_pass(plan.service.fetch(pending_df, quota))
        request_count += metrics["requests"]
        while (
            quota
            and (quota := max(0, quota - metrics["attempts"]))
            and metrics["cut_short"]
        ):
            retried_passes.append(journal.last_pass())
            pending_df = (
                journal.read()
                .filter(f"pass_no = {retried_passes[-1]} AND cut_short")
                .select(*REQUEST_KEY)
            )
            metrics = journal.add_pass(plan.service.fetch(pending_df, quota))

    was_retried = F.col("cut_short") & F.col("pass_no").isin(retried_passes)
    failures_df = (
        journal.read()
        .filter(f"pass_no > {prior_pass_count} AND record_count IS NULL")
        .filter(~was_retried)
    )
    reason = F.when(F.col("cut_short"), "over_quota").otherwise(
        responses.failure_reason()
    )
    return request_count, failures_df.select(
        *REQUEST_KEY, "status", "body", "attempts", reason.alias("reason")
    )


def extract(
    plan: ExtractPlan, location: str, quarantine: Quarantine, resume: bool = True
) -> ExtractResult:
    """Extract and overwrite the raw stage at ``location``. With ``resume``, reuse an interrupted run's responses.

    Failed requests are quarantined with their parameters. With a strict quarantine, any failure prevents publishing.
    """
    stage = RawStage(plan.makes.sparkSession, location)
    journal = ResponseJournal(stage, resume)
    prior_pass_count = journal.last_pass()
    request_count, failures_df = fetch_pending_responses(plan, journal)
    failure_count = quarantine.put(STEP, failures_df)

    responses_df = journal.read().filter("record_count > 0")
    if prior_pass_count:
        # The interrupted run may have requested pairs outside the current plan.
        responses_df = responses_df.join(
            responses.build_parameter_grid(plan.makes, plan.years),
            list(REQUEST_KEY),
            "left_semi",
        )
    stage.write(
        responses_df.select(F.explode("records").alias("record")), plan.records_per_file
    )
    return ExtractResult(
        location,
        False,
        request_count,
        failure_count,
        stage,
        stage.versions.require_current(),
    )


def extract_unless_staged(
    plan: ExtractPlan,
    location: str,
    quarantine: Quarantine,
    refresh: bool = False,
    resume: bool = False,
) -> ExtractResult:
    """Reuse a published raw stage without any requests or writes. If none exists, start or resume an extract.

    ``refresh`` requests every pair again, unless ``resume`` is also set to continue the last interrupted run.
    """
    stage = RawStage(plan.makes.sparkSession, location)
    version = None if refresh else stage.published()
    if version is None:
        return extract(plan, location, quarantine, resume or not refresh)
    return ExtractResult(location, True, 0, 0, stage, version)
