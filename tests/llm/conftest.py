"""Spark session fixture that forces small tables through the large-input code paths."""

import pytest

from salesvane.session import ROWS_PER_TASK_CONF_KEY


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session with auto-broadcast disabled, hot keys salted and small Arrow batches."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONF_KEY, 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
    return session
