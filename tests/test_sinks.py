"""Tests that sink writes are idempotent when a batch is repeated or retried after a crash."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import alert, bar, millis, create_df
from tests.compare import to_sorted_tuples
from tradestream import schemas, storage
from tradestream.sources import kafka


def bars(spark, *rows):
    return create_df(spark, schemas.STORED_BARS, list(rows))


def test_upsert_preserves_files_in_other_partitions(spark, stores):
    stores.bars.write(bars(spark, bar(0, 1.0)), "old")
    old_files = set(Path(stores.bars.path).rglob("*.parquet"))
    for close in (2.0, 3.0):
        stores.bars.write(bars(spark, bar(86_400, close)), f"close-{close}")
    assert old_files < set(Path(stores.bars.path).rglob("*.parquet"))
    assert to_sorted_tuples(stores.bars.read(spark), "close") == [(1.0,), (3.0,)]


def test_upsert_rewrites_only_changed_minutes(spark, stores):
    def get_row_counts_by_inode():
        files = Path(stores.bars.path).rglob("*.parquet")
        return {file.stat().st_ino: pq.read_metadata(file).num_rows for file in files}

    initial_bars = [
        bar(60 * minute, 1.0, ticker) for minute in range(60) for ticker in "ABC"
    ]
    stores.bars.write(bars(spark, *initial_bars), "hour")
    for close in 2.0, 3.0:
        before = get_row_counts_by_inode()
        stores.bars.write(bars(spark, bar(600, close)), f"close-{close}")
        assert [
            count
            for inode, count in get_row_counts_by_inode().items()
            if inode not in before
        ] == [3]
        assert to_sorted_tuples(stores.bars.read(spark).groupBy("close").count()) == [
            (close, 1),
            (1.0, 179),
        ]


def test_replay_completes_upsert_after_crash_between_partitions(
    spark, stores, monkeypatch
):
    for batch_id in "hour", "minutes":
        stores.bars.write(
            bars(spark, bar(0, 1.0), bar(60, 1.0), bar(60, 2.0, "B")), batch_id
        )
    original_replace_with = storage.SharedPath.replace_with

    def fail_after_replace(target, file):
        original_replace_with(target, file)
        raise OSError("made-up crash")

    updates_df = bars(spark, bar(0, 9.0), bar(60, 9.0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage.SharedPath, "replace_with", fail_after_replace)
        stores.bars.write(updates_df, "changes")
    assert to_sorted_tuples(stores.bars.read(spark), "close") == [
        (1.0,),
        (2.0,),
        (9.0,),
    ]
    stores.bars.write(updates_df, "changes")
    assert to_sorted_tuples(stores.bars.read(spark), "close") == [
        (2.0,),
        (9.0,),
        (9.0,),
    ]


def test_repeated_restore_preserves_upserts(spark, stores):
    stores.bars.restore(bars(spark, bar(0, 1.0)))
    stores.bars.write(bars(spark, bar(0, 2.0)), "later")
    stores.bars.restore(bars(spark, bar(0, 1.0)))
    assert to_sorted_tuples(stores.bars.read(spark), "close") == [(2.0,)]


@pytest.fixture
def machine_in_new_york(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


def test_batch_append_is_atomic_and_idempotent(spark, stores):
    batch_df = create_df(spark, schemas.OUTBOX, [alert(1, 0), alert(2, 0)]).repartition(
        2
    )
    failing_df = batch_df.withColumn("message", F.assert_true(F.col("alert_id") == 1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        stores.outbox.write(failing_df, "batch")
    assert stores.outbox.write(batch_df.limit(0), "empty") == 0
    assert not list(Path(stores.outbox.path).rglob("batch=*"))
    for _ in range(2):
        stores.outbox.write(batch_df, "batch")
    assert to_sorted_tuples(stores.outbox.read(spark), "alert_id") == [(1,), (2,)]


def test_kafka_options_include_topic_and_allow_overrides():
    default_topic = kafka.KafkaTopic("a:1", "trades")
    servers = {"kafka.bootstrap.servers": "a:1"}
    assert default_topic.read_options("latest") == servers | {
        "subscribe": "trades",
        "startingOffsets": "latest",
    }
    assert (
        default_topic.write_options() == servers | {"topic": "trades"}
        and not default_topic.rate_limited
    )
    overrides = {
        "startingoffsets": '{"trades": {"0": 7}}',
        "maxOffsetsPerTrigger": "10",
    }
    custom_topic = kafka.KafkaTopic("a:1", "trades", overrides)
    assert custom_topic.read_options("latest") == servers | overrides | {
        "subscribe": "trades"
    }
    assert custom_topic.rate_limited
    with pytest.raises(ValueError, match="per partition"):
        default_topic.read_options(7)


def test_kafka_records_round_trip_with_unique_message_ids(spark):
    records = spark.range(6).selectExpr(
        "binary('Ä') AS key",
        "binary(string(id)) AS value",
        "int(id % 2) AS partition",
        "id div 2 AS offset",
        "timestamp_seconds(id) AS timestamp",
    )
    messages = kafka.from_records(records)
    assert messages.dtypes == create_df(spark, schemas.MESSAGES, []).dtypes
    assert [
        value for _, value in to_sorted_tuples(messages, "message_id", "msg_value")
    ] == list("012345")
    assert messages.select("message_id").distinct().count() == 6
    assert to_sorted_tuples(kafka.to_records(messages)) == [
        ("Ä", value) for value in "012345"
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df, count = storage.materialize(spark.range(5), "numbers")
    assert count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_overwriting_file_leaves_no_stale_checksum(spark, tmp_path):
    file = storage.SharedPath(spark, f"{tmp_path}/note")
    for text in "first", "other":
        file.write_text(text)
        assert file.read_text() == text
    assert {path.name for path in tmp_path.iterdir()} == {"note", ".note.crc"}
