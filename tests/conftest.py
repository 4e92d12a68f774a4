from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shortlist.operators import joins, ordering
from shortlist.session import build_session
from shortlist.sources.workspace import Workspace
from tests.support import CLUSTER_LIKE_CONF, get_data_dir, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def as_on_a_cluster(spark: SparkSession, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(ordering, "MIN_SLICED_ROWS", 0)
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def workspace(spark: SparkSession, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work"))


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_dir("sf0.01")
