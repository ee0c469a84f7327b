import os
from hashlib import sha256
from pathlib import Path

import pytest

from martwright.session import build_session
from martwright.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root folder of the sample exports, which has one subfolder per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small edge-case exports with many nulls, ties, hot keys and boundary values."""
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def exports(tmp_path_factory):
    """Provide a factory that writes the given tables, leaves the rest empty and returns the folder."""
    return lambda **tables: write_exports(tmp_path_factory.mktemp("exports"), **tables)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate production-sized tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def large_shop(spark, exports):
    """Write exports whose 5,000 users and 5,000 products exceed a lowered broadcast threshold.

    The keys are skewed: 90% of the 10,000 orders and 30,000 lines reference nine users and nine
    products.
    """

    def get_skewed_key(row_index: int) -> int:
        return row_index % 10 or row_index // 6

    # Use digests as synthetic emails and titles.
    digests = [sha256(str(n).encode()).hexdigest() for n in range(5000)]
    folder = exports(
        users=[{"email": digest} for digest in digests],
        products=[{"title": digest} for digest in digests],
        orders=[{"user_id": get_skewed_key(n)} for n in range(10_000)],
        order_items=[
            {"order_id": n // 3, "product_id": get_skewed_key(n)} for n in range(30_000)
        ],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        yield folder


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_exports(request, samples, awkward, exports) -> str:
    """Parametrize a test over the smallest sample, the edge-case tables and empty tables."""
    folders = {"sample": str(samples / "sf0.001"), "awkward": awkward}
    return folders.get(request.param) or exports()
