"""Streaming and incremental maintenance against the batch result, on rows built here."""

import os

import pytest
from pyspark.sql import functions as F

from builders import movements
from stockcast.operators.rotation import classify_rotation
from stockcast.operators.sales import line_state, order_lines, weekly_sales
from stockcast.streaming import changelog, incremental, maintenance, stream

# Made-up movements: a split line whose late move shifts it to a later week,
# an undated first move, a repeated row, a return and rows that are unusable.
ROWS = [
    (1, "SO1", 5, None, 9, 2, "2026-10-05 10:00:00"),
    (2, "SO2", 5, 1, 8, 1, "2026-10-06 10:00:00"),
    (3, "SO3", 6, 2, 8, 4, None),
    (3, "SO3", 6, 2, 8, 4, None),
    (4, None, 6, 2, 8, 4, "2026-10-06 10:00:00"),
    (5, "SO3", 6, 3, 8, 1, "2026-10-14 10:00:00"),
    (6, "SO4", 7, 1, 7, -1, "2026-10-20 10:00:00"),
    (7, "SO1", 5, 7, 9, 3, "2026-10-21 10:00:00"),
    (8, "SO5", 5, 1, 9, 2, "2026-10-22 10:00:00"),
]


def _batches(spark):
    return [movements(spark, ROWS[i : i + 3]) for i in range(0, len(ROWS), 3)]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_merge_equals_batch(spark, tmp_folder):
    store = os.path.join(tmp_folder, "store")
    for n, b in enumerate(_batches(spark)):
        assert incremental.merge_movement_batch(spark, b, n, store)
    assert not incremental.merge_movement_batch(spark, _batches(spark)[-1], 2, store)
    full = movements(spark, ROWS)
    assert _sorted(incremental.stored_weekly_sales(spark, store)) == _sorted(weekly_sales(order_lines(full)))
    assert _sorted(maintenance.current_order_lines(spark, store)) == _sorted(order_lines(full))
    by_week = {r.week.isoformat(): r.sales for r in incremental.stored_weekly_sales(spark, store).filter(F.col("product_id") == 5).collect()}
    assert by_week["2026-10-05"] == 1.0
    assert by_week["2026-10-19"] == 7.0


def test_stream_with_restart_equals_batch(spark, tmp_folder):
    source, store, ckpt = (os.path.join(tmp_folder, p) for p in ("source", "store", "ckpt"))
    batches = _batches(spark)
    for phase in ((0, 1), (2,)):
        for n in phase:
            batches[n].coalesce(1).write.parquet(os.path.join(source, f"b{n}"))
        q = stream.start_movement_stream(
            stream.movement_stream(spark, source, files_per_trigger=1, recursive=True), store, ckpt, maintain_rotation=True
        )
        q.awaitTermination()
    full = movements(spark, ROWS)
    assert _sorted(maintenance.current_weekly_sales(spark, store)) == _sorted(weekly_sales(order_lines(full)))
    assert _sorted(maintenance.current_rotation(spark, store)) == _sorted(classify_rotation(weekly_sales(order_lines(full))))


def test_stream_writes_one_file_for_each_bucket(spark, tmp_folder):
    source, store, ckpt = (os.path.join(tmp_folder, p) for p in ("source", "store", "ckpt"))
    rows = [(n, f"SO{n}", 5 + n % 2, 1, 9, 2, "2026-10-05 10:00:00") for n in range(60)]  # made up: two products in many orders
    movements(spark, rows).write.parquet(source)
    stream.start_movement_stream(stream.movement_stream(spark, source), store, ckpt).awaitTermination()
    stored = maintenance.line_changes(spark, store)
    assert stored.count() == 60
    assert len(stored.inputFiles()) == len(changelog.buckets_of(stored))


def test_compaction_keeps_results(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(maintenance, "COMPACT_EVERY", 1)
    store = os.path.join(tmp_folder, "store")
    for n, b in enumerate(_batches(spark)):
        assert incremental.merge_movement_batch(spark, b, n, store)
    assert os.path.isdir(os.path.join(store, "weekly_snapshots", "version=2"))
    full = movements(spark, ROWS)
    assert _sorted(incremental.stored_weekly_sales(spark, store)) == _sorted(weekly_sales(order_lines(full)))
    assert _sorted(maintenance.current_order_lines(spark, store)) == _sorted(order_lines(full))


def test_new_checkpoint_over_a_used_store_is_refused(spark, tmp_folder):
    source, store = os.path.join(tmp_folder, "source"), os.path.join(tmp_folder, "store")
    movements(spark, ROWS).write.parquet(source)
    stream.start_movement_stream(stream.movement_stream(spark, source), store, os.path.join(tmp_folder, "first")).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        stream.start_movement_stream(stream.movement_stream(spark, source), store, os.path.join(tmp_folder, "second"))


def test_merge_reads_only_the_buckets_of_its_products(spark, tmp_folder):
    store = os.path.join(tmp_folder, "store")
    assert incremental.merge_movement_batch(spark, movements(spark, ROWS), 0, store)
    one = changelog.buckets_of(spark.createDataFrame([(7,)], "product_id long"))
    files = maintenance.current_line_states(spark, store, buckets=one)
    assert {r.product_id for r in files.collect()} == {7}


def test_snapshot_can_be_written_again(spark, tmp_folder):
    store = os.path.join(tmp_folder, "store")
    for n, b in enumerate(_batches(spark)):
        incremental.merge_movement_batch(spark, b, n, store)
    before = _sorted(maintenance.current_order_lines(spark, store))
    for _ in range(2):
        maintenance.maybe_compact(spark, store, 2, every=1)
    assert _sorted(maintenance.current_order_lines(spark, store)) == before


def test_stored_lines_are_read_once_and_not_sorted(spark, tmp_folder):
    store = os.path.join(tmp_folder, "store")
    for version, day in enumerate(("2026-10-05", "2026-10-21")):  # the line moves to a later week
        line = line_state(movements(spark, [(version, "SO1", 5, 1, 9, 2, f"{day} 10:00:00")]))
        maintenance.record_line_states(store, version, line)
    stored = changelog.history(spark, maintenance.lines_path(store), maintenance.LINE_STATE_SCHEMA, 1)
    changed = maintenance.changed_weeks(stored, 1)
    assert _sorted(changed.select(F.col("week").cast("string"), "sales", "customers", "deleted")) == [("2026-10-05", None, None, True), ("2026-10-19", 2.0, 1, False)]
    for rows in (changed, maintenance.current_line_states(spark, store)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan and "Join" not in plan
