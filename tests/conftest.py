from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import sample_data_dir, settings
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tillroll tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # The remaining settings only reduce the overhead of running many small queries.
            "spark.sql.leafNodeDefaultParallelism": 3,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": 5000,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    """Simulate large inputs by disabling auto-broadcast joins and AQE partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data directories by kind: sample, plus generated edge-case, all-null and empty."""
    writers = {
        "odd": odd_tables.write_odd_tables,
        "null": odd_tables.write_null_tables,
        "empty": odd_tables.write_empty_tables,
    }
    paths = {"sample": sample_data_dir("sf0.01")}
    for kind, write in writers.items():
        path = tmp_path_factory.mktemp(kind)
        write(path)
        paths[kind] = str(path)
    return paths


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]
