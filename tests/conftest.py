import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from beatwatch import session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark = session.build_session(
        {
            "spark.master": "local[*,3]",
            "spark.driver.memory": "6g",
            # Size the code caches for the generated code of hundreds of distinct queries.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not spark.conf.get(session.CHECKPOINT_DIR, None):
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory) -> str:
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("hostile"), made_up.generate_dirty_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides the session config."""

    @contextmanager
    def temporary_conf(settings):
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return temporary_conf


@pytest.fixture(scope="session")
def huge_settings():
    """Return settings that force large-scale code paths on small data.

    Few lookup tables fit the broadcast limit, and keys exceed the per-task row limit. The session
    also uses a time zone with daylight saving time, which must not affect results.
    """
    return {
        session.MAX_BROADCAST_BYTES: "400",
        session.ROWS_PER_TASK: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "24k",
        "spark.sql.session.timeZone": "America/New_York",
    }


@pytest.fixture
def as_if_huge(configured, huge_settings):
    with configured(huge_settings):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_scale(request):
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
