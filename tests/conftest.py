import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallylake import Lake, Settings
from tests.odd_rows import odd_tables, make_tied_tables
from tests.support import write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone far from UTC to expose results that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session config for one test and restore it afterwards."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins, so joins are planned as they would be for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample lakes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_lake(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture(scope="session")
def tied_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("tied"), make_tied_tables())


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables(), []))


@pytest.fixture
def make_lake(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Lake]:
    """Return a factory that builds a lake from rows keyed by table name and saves its settings, if given."""

    def create_lake(settings: Settings | None = None, **tables: list[dict]) -> Lake:
        lake = Lake(
            spark, write_lake(tmp_path_factory.mktemp("lake"), tables), settings
        )
        if settings:
            lake.save_settings()
        return lake

    return create_lake


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")
