import os
from pathlib import Path

import pytest

from marketwake.session import build_session
from marketwake.storage.lake import Lake
from tests.builders import FeedDirectory
from tests.comparison import Dataset
from tests.made_up_market import write_market_feeds


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", {"spark.sql.shuffle.partitions": "3", "spark.driver.memory": "3g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.01"
    )
    return Dataset(str(Path(data_dir) / "sf0.01"))


@pytest.fixture(scope="session")
def made_up(spark, tmp_path_factory):
    feeds = FeedDirectory(tmp_path_factory.mktemp("market"))
    write_market_feeds(feeds)
    return Dataset(feeds.dir)


@pytest.fixture(params=["made_up", "sample"])
def market(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def feeds(spark, tmp_path):
    return FeedDirectory(tmp_path / "feeds")
