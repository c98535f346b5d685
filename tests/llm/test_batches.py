"""Tests for the size of the Arrow batches sent to Python workers."""

from salesvane.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_arrow_batch_size,
)


def test_sets_default_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == str(BATCH_BYTES)
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "100m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "100m"
