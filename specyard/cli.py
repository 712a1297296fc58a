"""Command-line interface with one subcommand per job, for use from a scheduler or shell."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from specyard.errors import ConfigurationError, SpecyardError
from specyard.operators.json_records import MAX_COLUMNS
from specyard.operators.responses import MODEL_YEARS, MONTHLY_QUOTA
from specyard.plans import flows, load, maintain, replay, transform
from specyard.plans.extract import ExtractPlan, ExtractResult, extract_unless_staged
from specyard.plans.load import LoadResult
from specyard.queries import (
    catalog,
    cleaning,
    deliveries,
    extracts,
    loads,
    profiles,
    streams,
)
from specyard.session import build_session, create_small_dataframe
from specyard.sinks.catalog import CatalogTable
from specyard.sinks.jdbc import JdbcTable
from specyard.sinks.json_files import RECORDS_PER_FILE
from specyard.sinks.quarantine import Quarantine
from specyard.sinks.table import Table
from specyard.sources.rest import HttpService
from specyard.sources.service import ReplayService, Service
from specyard.sources.tables import read_table, stream_table
from specyard.streaming import ingest, monitors

logger = logging.getLogger(__name__)

# Read secrets from the environment to keep them out of process lists and shell history.
API_KEY_ENV_VAR = "SPECYARD_API_KEY"
DATABASE_ENV_VARS = {"user": "SPECYARD_DB_USER", "password": "SPECYARD_DB_PASSWORD"}

# Makes to extract when none are specified.
DEFAULT_MAKES = ("Motomel", "Zanella", "Honda", "Kawasaki", "Harley-Davidson")

# Maps each streaming job name to its class and source landing table.
STREAMS = {
    "responses": (ingest.ResponseIngest, "api_responses"),
    "raw-files": (ingest.RawFileLoad, "raw_files"),
    "latest": (ingest.LatestRecords, "spec_records"),
    "distinct": (ingest.DistinctRecords, "record_lines"),
    "health": (monitors.RequestHealth, "api_responses"),
    "open-failures": (monitors.OpenFailures, "api_responses"),
    "keys": (monitors.KeyRegistry, "record_lines"),
}

QUERIES = {
    name: function
    for module in (extracts, deliveries, loads, cleaning, profiles, catalog, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


class Commands:
    """Subcommand handlers, with helpers that build their dependencies from the parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    def extract(self) -> ExtractResult:
        """Extract from the API to a raw stage, unless a complete stage already exists."""
        options = self.options
        return extract_unless_staged(
            self._plan(),
            options.raw,
            self._quarantine(),
            options.refresh,
            options.resume,
        )

    def transform(self) -> int:
        """Transform a raw stage into a typed stage."""
        return transform.transform_stage(
            self.spark, self.options.raw, self.options.typed, self._quarantine()
        )

    def load(self) -> LoadResult:
        """Overwrite the wide table with a typed stage."""
        return load.load_typed_stage(
            self.spark, self.options.typed, self._table(), self._quarantine()
        )

    def append(self) -> LoadResult:
        """Append a raw stage to the narrow table."""
        return load.append_raw_stage(
            self.spark, self.options.raw, self._table(), self._quarantine()
        )

    def overwrite(self) -> DataFrame:
        """Overwrite the wide table with a raw stage and show a profile of both."""
        return load.overwrite_from_raw_stage(
            self.spark, self.options.raw, self._table(), self._quarantine()
        )

    def recreate(self) -> LoadResult:
        """Recreate a table from a raw stage, with one column per JSON key."""
        raw_path = self.options.raw
        max_columns = self.options.max_columns
        return load.recreate_from_raw_stage(
            self.spark, raw_path, self._table(), self._quarantine(), max_columns
        )

    def load_log(self) -> LoadResult:
        """Overwrite the wide table with the records in the request log."""
        return replay.load_responses(
            self._landed("api_responses"), self._table(), self._quarantine()
        )

    def replay_quarantine(self) -> DataFrame:
        """Fill in missing values in records quarantined by load-log and append those that become valid."""
        return (
            replay.replay_quarantine(self._quarantine(), self._table())
            .groupBy("released")
            .count()
        )

    def extract_append(self) -> LoadResult:
        """Run a fresh extract and append it to the narrow table."""
        return flows.append_flow(
            self._plan(),
            self.options.raw,
            self._table(),
            self._quarantine(),
            self.options.resume,
        )

    def extract_overwrite(self) -> LoadResult:
        """Extract or reuse the raw stage, transform it, and overwrite the wide table."""
        stage_paths = (self.options.raw, self.options.typed)
        flags = (self.options.refresh, self.options.resume)
        return flows.overwrite_flow(
            self._plan(), *stage_paths, self._table(), self._quarantine(), *flags
        )

    def compact(self) -> int:
        """Compact a raw stage into a new stage with files of bounded size."""
        stage_paths = (self.options.raw, self.options.to)
        return transform.compact_stage(
            self.spark, *stage_paths, self._quarantine(), self.options.records_per_file
        )

    def bulk_load(self) -> LoadResult:
        """Export the landed records as delimited files and bulk append them to the narrow table."""
        load.export_for_bulk_load(
            self._landed("spec_records"),
            self.options.to,
            self._quarantine(),
            self.options.files,
        )
        return load.bulk_load(self.spark, self.options.to, self._table())

    def upsert(self) -> DataFrame:
        """Upsert the latest landed record for each model year into the narrow table."""
        merged_df = maintain.upsert_latest(
            self._landed("spec_records"), self._table(), self._quarantine()
        )
        return merged_df.groupBy("merge_action").count()

    def append_new(self) -> int:
        """Append the landed records that are not already in the narrow table."""
        return maintain.append_new_rows(
            self._landed("spec_records"), self._table(), self._quarantine()
        ).count()

    def replace_slices(self) -> DataFrame:
        """Overwrite the narrow table's make/year slices that have a successful response in the request log."""
        return maintain.replace_slices(
            self._landed("api_responses"), self._table(), self._quarantine()
        )

    def dedupe(self) -> int:
        """Rewrite a table without duplicate rows."""
        return maintain.deduplicate_table(self._table()).count()

    def stream(self) -> None:
        """Run a streaming job on a landing table."""
        job_class, source_table = STREAMS[self.options.job]
        stream_df = stream_table(self.spark, self.options.data_dir, source_table)
        job_class(self.spark, self.options.to).start(
            stream_df, self.options.every
        ).awaitTermination()

    def query(self) -> DataFrame | None:
        """Run a predefined query and show or save its result."""
        result_df = QUERIES[self.options.name](self.spark, self.options.data_dir)
        return (
            result_df.write.parquet(self.options.save)
            if self.options.save
            else result_df
        )

    def _landed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.options.data_dir, name)

    def _quarantine(self) -> Quarantine:
        return Quarantine(self.spark, self.options.quarantine, self.options.strict)

    def _table(self) -> Table:
        options = self.options
        if not options.jdbc_url:
            return CatalogTable(
                self.spark,
                options.table,
                options.table_location,
                bucket_count=options.buckets,
            )
        properties = {
            key: os.environ[env_var]
            for key, env_var in DATABASE_ENV_VARS.items()
            if env_var in os.environ
        }
        if options.jdbc_driver:
            properties["driver"] = options.jdbc_driver
        return JdbcTable(
            self.spark,
            options.jdbc_url,
            options.table,
            properties,
            options.jdbc_connections,
            create_options=options.layout,
        )

    def _service(self) -> Service:
        options = self.options
        if options.replay:
            return ReplayService(self.spark.read.parquet(options.replay))
        if API_KEY_ENV_VAR not in os.environ:
            raise ConfigurationError(
                f"put the service's key into the environment variable {API_KEY_ENV_VAR}"
            )
        return HttpService(
            options.url,
            os.environ[API_KEY_ENV_VAR],
            connections=options.connections,
            requests_per_second=options.rate,
        )

    def _plan(self) -> ExtractPlan:
        options = self.options
        if options.makes_table:
            makes_df = self.spark.read.parquet(options.makes_table)
        else:
            makes_df = create_small_dataframe(
                self.spark, [(make,) for make in options.makes], "make string"
            )
        return ExtractPlan(
            makes_df,
            self._service(),
            options.years,
            options.years_per_pass,
            options.quota,
        )


def _service_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help=f"the service's endpoint; its key is read from ${API_KEY_ENV_VAR}"
    )
    source_group.add_argument(
        "--replay", metavar="LOG", help="answer from this Parquet request log instead"
    )
    parser.add_argument("--makes", nargs="+", default=DEFAULT_MAKES)
    parser.add_argument(
        "--makes-table",
        metavar="PATH",
        help="take the makes from this Parquet table instead",
    )
    parser.add_argument("--years", nargs="+", type=int, default=MODEL_YEARS)
    parser.add_argument(
        "--years-per-pass",
        type=int,
        default=1,
        help="store the answers after every so many years",
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="requests in flight at a time"
    )
    parser.add_argument(
        "--rate", type=float, default=float("inf"), help="most requests per second"
    )
    parser.add_argument(
        "--quota", type=int, default=MONTHLY_QUOTA, help="most requests in this run"
    )


def _table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="the table's name in the catalog or database"
    )
    parser.add_argument(
        "--table-location",
        metavar="FOLDER",
        help="where a catalog table keeps its files",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="into how many buckets the first merge deals a catalog table",
    )
    parser.add_argument(
        "--jdbc-url",
        help=f"a SQL database; log in with ${' and $'.join(DATABASE_ENV_VARS.values())}",
    )
    parser.add_argument(
        "--jdbc-driver",
        metavar="CLASS",
        help="the JDBC class, such as org.postgresql.Driver",
    )
    parser.add_argument("--jdbc-connections", type=int, default=4)
    parser.add_argument(
        "--layout",
        default="",
        metavar="SQL",
        help="clauses that end the database's CREATE TABLE",
    )


def _quarantine_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine",
        required=True,
        metavar="FOLDER",
        help="where unusable input is set aside",
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop instead, before the target changes"
    )


def _make_option(*names: str, **kwargs) -> Callable[[argparse.ArgumentParser], object]:
    return lambda parser: parser.add_argument(*names, **kwargs)


def build_parser() -> argparse.ArgumentParser:
    raw = _make_option("--raw", required=True, metavar="LOCATION", help="the raw stage")
    typed = _make_option(
        "--typed", required=True, metavar="LOCATION", help="the typed stage"
    )
    target = _make_option(
        "--to", required=True, metavar="LOCATION", help="where the job writes its files"
    )
    data_dir = _make_option(
        "--data-dir",
        required=True,
        metavar="FOLDER",
        help="the folder of landed tables",
    )
    refresh = _make_option(
        "--refresh",
        action="store_true",
        help="ask for everything again, whatever is staged",
    )
    resume = _make_option(
        "--resume",
        action="store_true",
        help="keep the answers of the last run that stopped",
    )
    max_columns = _make_option(
        "--max-columns",
        type=int,
        default=MAX_COLUMNS,
        help="refuse records with more keys",
    )
    file_count = _make_option("--files", type=int, help="how many files the export has")
    records_per_file = _make_option(
        "--records-per-file", type=int, default=RECORDS_PER_FILE
    )
    load_options = (_table_options, _quarantine_options)
    commands = {
        Commands.extract: (_service_options, raw, refresh, resume, _quarantine_options),
        Commands.transform: (raw, typed, _quarantine_options),
        Commands.load: (typed, *load_options),
        Commands.append: (raw, *load_options),
        Commands.overwrite: (raw, *load_options),
        Commands.recreate: (raw, max_columns, *load_options),
        Commands.load_log: (data_dir, *load_options),
        Commands.replay_quarantine: load_options,
        Commands.extract_append: (_service_options, raw, resume, *load_options),
        Commands.extract_overwrite: (
            _service_options,
            raw,
            typed,
            refresh,
            resume,
            *load_options,
        ),
        Commands.compact: (raw, target, records_per_file, _quarantine_options),
        Commands.bulk_load: (data_dir, target, file_count, *load_options),
        Commands.upsert: (data_dir, *load_options),
        Commands.append_new: (data_dir, *load_options),
        Commands.replace_slices: (data_dir, *load_options),
        Commands.dedupe: (_table_options,),
        Commands.stream: (
            _make_option("job", choices=STREAMS),
            data_dir,
            target,
            _make_option(
                "--every",
                metavar="INTERVAL",
                help="keep running, such as '1 minute'; else stop once caught up",
            ),
        ),
        Commands.query: (
            _make_option(
                "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
            ),
            data_dir,
            _make_option(
                "--save", metavar="FOLDER", help="write the result as Parquet"
            ),
        ),
    }
    parser = argparse.ArgumentParser(prog="specyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status, which is 1 if the job raises a ``SpecyardError``."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("specyard").setLevel(logging.INFO)
    try:
        result = options.command(Commands(build_session(), options))
    except SpecyardError as error:
        logger.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(50, truncate=40)
    elif result is not None:
        print(result)
    return 0
