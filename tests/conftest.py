"""Shared pytest fixtures."""

from __future__ import annotations

import os
import time
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from shoptrail.session import build_session
from tests.builders import write_tables
from tests.hostile import generate_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession. Uses a time zone with a half-hour offset and DST to catch zone-dependent results."""
    # Collected timestamps are converted to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "2g",
        # Thousands of tiny queries gain nothing from the optimizing JIT compiler or a large young generation.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn400m",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("shoptrail-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    """Directory of the sample tables at the medium scale factor."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory) -> str:
    """Directory of small adversarial tables with malformed values, ties and boundary cases."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables()
    )


@pytest.fixture(params=["sample", "hostile"])
def any_folder(request) -> str:
    """Input directory, parametrized over the sample and adversarial tables."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module")
def start_cases(request):
    """Function that submits a check for each selected case of a parametrized test and returns futures by case id.

    Small Spark jobs are dominated by scheduling overhead, so running a few concurrently saves most of the time.
    """
    pool = ThreadPoolExecutor(max_workers=4)

    def submit_cases(test_fn, check_fn) -> dict[str, Future]:
        cases = [
            item.callspec for item in request.session.items if item.function is test_fn
        ]
        return {case.id: pool.submit(check_fn, **case.params) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
