import os

import pytest

from tests import awkward_data
from tests.builders import TopicPublisher
from tradestream.session import build_session
from tradestream.sinks.stores import Stores


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
        "spark.ui.showConsoleProgress": "false",
        # A zone with a half-hour offset and daylight saving exposes any reliance on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stores(tmp_path):
    return Stores(str(tmp_path / "stores"))


@pytest.fixture
def send_trades(spark, stores):
    return TopicPublisher(spark, stores.trade_topic)


@pytest.fixture
def send_news(spark, stores):
    return TopicPublisher(spark, stores.news_topic)


@pytest.fixture
def checkpoint(stores):
    return stores.checkpoint("job")
