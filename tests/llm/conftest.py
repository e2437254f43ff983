import random

import pytest

from tallytide.llm import batches


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture(autouse=True)
def small_batches(monkeypatch, configure):
    """Reduce batch sizes so that even a small table spans several Arrow batches and slices."""
    monkeypatch.setattr(batches, "SLICE_BYTES", 20_000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, as large ones would."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        }
    )
