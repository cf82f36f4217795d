"""Shared fixtures for the Spark session and small test catalogs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from filmhouse.catalog.store import Catalog
from filmhouse.session import build_session
from tests.odd_data import write_data_folder, write_edge_case_data
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repository so that workers cannot import the package, as on a real cluster.
    with chdir(work_dir):
        session = build_session("local[*]", conf)
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(work_dir / "derby.log")
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory containing edge-case rows."""
    return write_edge_case_data(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["ordinary", "odd"])
def any_dir(request: pytest.FixtureRequest, odd_dir: str) -> str:
    """Parametrize a test over the smallest standard dataset and the edge-case dataset."""
    return odd_dir if request.param == "odd" else get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def tiny_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with two movies, two actors and one genre. Movie 1 has one actor and one genre."""
    return write_data_folder(
        tmp_path_factory.mktemp("tiny"),
        movies=[{"id": 1, "title": "One", "runtime": 5}, {"id": 2, "title": "Two"}],
        actors=[(10, "Ada"), (11, "Bo")],
        genres=[(7, "Drama")],
        movie_actors=[(1, 10)],
        movie_genres=[(1, 7)],
    )


@pytest.fixture
def catalog(spark: SparkSession, tiny_dir: str) -> Catalog:
    """Return a fresh copy of the catalog in ``tiny_dir``."""
    return Catalog.copy_of(spark, tiny_dir)
