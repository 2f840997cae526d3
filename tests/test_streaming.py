"""Streaming cleaning: batches of any size, stops and restarts, repeats across batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cartwheel.operators.cleaning import clean_events
from cartwheel.sources.events import read_raw_events
from cartwheel.streaming.clean_stream import run_clean_stream
from tests.conftest import data_dir


def write_chunks(table, folder, bounds, start_index):
    for i, (lo, hi) in enumerate(bounds):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{start_index + i:04d}.parquet"))


@pytest.mark.parametrize("repeat_key", ["columns", "digest"])
def test_restarts_give_the_batch_result(spark, scratch_dir, repeat_key):
    raw_path = os.path.join(data_dir("sf0.001"), "shop_events.parquet")
    table = pq.read_table(raw_path)
    n = table.num_rows
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    sink, checkpoint = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "checkpoint")
    cuts = [0, n // 7, n // 3, n // 2, (3 * n) // 4, n]
    chunks = list(zip(cuts, cuts[1:]))

    write_chunks(table, source, chunks[:2], 0)
    run_clean_stream(spark, source, sink, checkpoint, max_files_per_trigger=1, repeat_key=repeat_key)
    write_chunks(table, source, chunks[2:4], 2)
    run_clean_stream(spark, source, sink, checkpoint, max_files_per_trigger=1, repeat_key=repeat_key)
    write_chunks(table, source, chunks[4:], 4)
    # A late second copy of the first rows: repeats must be recognized across batches.
    write_chunks(table, source, [(0, n // 5)], 9)
    result = run_clean_stream(spark, source, sink, checkpoint, max_files_per_trigger=2, repeat_key=repeat_key)

    expected = clean_events(read_raw_events(spark, raw_path))
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0
    assert expected.exceptAll(result).count() == 0

    again = run_clean_stream(spark, source, sink, checkpoint, repeat_key=repeat_key)
    assert again.count() == expected.count()


def test_stop_while_running_then_resume(spark, scratch_dir):
    import time

    from cartwheel.streaming.clean_stream import start_clean_stream

    raw_path = os.path.join(data_dir("sf0.001"), "shop_events.parquet")
    table = pq.read_table(raw_path)
    n = table.num_rows
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    cuts = [round(i * n / 8) for i in range(9)]
    write_chunks(table, source, list(zip(cuts, cuts[1:])), 0)
    sink, checkpoint = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "checkpoint")

    query = start_clean_stream(
        spark, source, sink, checkpoint, max_files_per_trigger=1, available_now=False, processing_time="0 seconds"
    )
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["batchId"] < 2) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    assert query.lastProgress is not None

    result = run_clean_stream(spark, source, sink, checkpoint, max_files_per_trigger=3)
    expected = clean_events(read_raw_events(spark, raw_path))
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_csv_exports_stream_like_batch(spark, scratch_dir):
    raw_path = os.path.join(data_dir("sf0.001"), "shop_events.parquet")
    frame = pq.read_table(raw_path).to_pandas()
    source = os.path.join(scratch_dir, "incoming_csv")
    os.makedirs(source)
    n = len(frame)
    for i, (lo, hi) in enumerate([(0, n // 3), (n // 3, (2 * n) // 3), ((2 * n) // 3, n), (0, n // 4)]):
        frame.iloc[lo:hi].to_csv(os.path.join(source, f"export-{i:03d}.csv"), index=False)
    sink, checkpoint = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "checkpoint")
    result = run_clean_stream(spark, source, sink, checkpoint, max_files_per_trigger=1, fmt="csv")
    expected = clean_events(read_raw_events(spark, source, fmt="csv"))
    assert result.count() == expected.count() > 0
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0
