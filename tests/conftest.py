"""Shared test fixtures, including the Spark session and input folders."""

import logging
import os
from collections.abc import Iterator
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from careerrank.config import DEFAULTS
from careerrank.plans.build import Build
from careerrank.session import create_session
from careerrank.sources.inputs import Inputs
from careerrank.sources.schemas import FEEDS
from careerrank.sources.site import Site
from careerrank.sources.warehouse import Warehouse
from tests import leagues
from tests.support import SqlTables, executed_plan


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    small_data_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", small_data_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def one_build_per_folder() -> Iterator[None]:
    """Cache one build per input folder to avoid recomputing scores for every test."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Build, "from_folder", staticmethod(cache(Build.from_folder)))
        yield


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return leagues.write_inputs(
        tmp_path_factory.mktemp("messy"), leagues.build_messy_league()
    )


@pytest.fixture(scope="session")
def first_load_folder(tmp_path_factory) -> str:
    """Return an input folder for the messy league, excluding late-arriving pulls."""
    league = leagues.build_messy_league()
    on_time = {
        feed: [
            row for row in league[feed] if row["pulled_at"] < DEFAULTS.first_load_end
        ]
        for feed in FEEDS
    }
    return leagues.write_inputs(tmp_path_factory.mktemp("first_load"), league | on_time)


@pytest.fixture(scope="session")
def tiny_folder(tmp_path_factory) -> str:
    return leagues.write_inputs(
        tmp_path_factory.mktemp("tiny"), leagues.build_tiny_league()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return leagues.write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sql_tables():
    return cache(SqlTables)


@pytest.fixture
def messy(spark, messy_folder) -> Inputs:
    return Inputs(spark, messy_folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def site(spark, tmp_path) -> Site:
    return Site(spark, str(tmp_path / "site"))


@pytest.fixture
def configure(spark) -> Iterator:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test, including intermediate results."""
    plans = []

    def wrap_write(original_write):
        def record_and_write(writer: DataFrameWriter, *args, **options) -> None:
            plans.append(executed_plan(writer._df))
            original_write(writer, *args, **options)

        return record_and_write

    for file_format in ("parquet", "json", "csv", "text"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            wrap_write(getattr(DataFrameWriter, file_format)),
        )
    return plans


@pytest.fixture
def reports(caplog) -> pytest.LogCaptureFixture:
    """Capture the library's log output at INFO level and above."""
    caplog.set_level(logging.INFO, "careerrank")
    return caplog
