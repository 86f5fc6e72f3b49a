"""Tests for Python worker memory use: Arrow batch sizes and per-stage caching."""

from types import SimpleNamespace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.functions import lit, repeat

from tallyframe.llm.tasks import CHUNK_BYTES, SESSION_SETTINGS, map_batches, store
from tallyframe.llm.workers import cached_per_stage
from tests.helpers import settings


def collect_batch_sizes(spark):
    texts = spark.range(0, 120, 1, 1).select(repeat(lit("x"), 100_000).alias("text"))
    sizes = map_batches(
        texts,
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size bigint",
    )
    return [row.size for row in sizes.collect()]


def test_entire_partition_is_streamed_in_small_batches(spark):
    sizes = collect_batch_sizes(spark)
    assert sum(sizes) >= 12_000_000 and max(sizes) < 3 * CHUNK_BYTES


def test_respects_batch_size_from_session_config(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "32m"}):
        assert len(collect_batch_sizes(spark)) == 1


def test_preconfigured_session_is_not_modified(spark, monkeypatch):
    session = spark.newSession()
    for key, value in SESSION_SETTINGS.items():
        session.conf.set(key, value)
    monkeypatch.setattr(type(session.conf), "set", None)
    assert store(session.range(3), "numbers").count() == 3 and collect_batch_sizes(
        session
    )


def test_cached_value_is_reused_within_stage_and_evicted_on_stage_change(monkeypatch):
    def get_cached_value(stage_id):
        monkeypatch.setattr(
            TaskContext, "get", lambda: SimpleNamespace(stageId=lambda: stage_id)
        )
        return cached_per_stage(list, "ab")

    first = get_cached_value(1)
    assert first == ["a", "b"] and get_cached_value(1) is first
    assert get_cached_value(2) is not first and get_cached_value(1) is not first
