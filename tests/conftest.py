import os
import uuid
from pathlib import Path

import pytest

from specyard.session import build_session
from specyard.sinks.catalog import CatalogTable
from specyard.sinks.jdbc import JdbcTable, create_embedded_database
from specyard.sinks.quarantine import Quarantine
from tests.odd_rows import write_edge_case_tables
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "specyard-tests",
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            # Use an unusual offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the landed tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small landed tables of edge-case rows and return their path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or get_writer(df)),
    )
    return plans


@pytest.fixture
def quarantine(spark, tmp_path) -> Quarantine:
    return Quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def strict(spark, tmp_path) -> Quarantine:
    return Quarantine(spark, str(tmp_path / "quarantine"), strict=True)


@pytest.fixture
def catalog_table(spark, tmp_path) -> CatalogTable:
    return CatalogTable(spark, f"specs_{uuid.uuid4().hex}", str(tmp_path / "table"))


@pytest.fixture
def database_table(spark, tmp_path) -> JdbcTable:
    return JdbcTable(
        spark,
        create_embedded_database(spark, str(tmp_path / "database")),
        "specs",
        connections=3,
    )


@pytest.fixture(params=["catalog_table", "database_table"])
def table(request):
    """Return a table that does not exist yet, parametrized over the catalog and JDBC sinks."""
    return request.getfixturevalue(request.param)
