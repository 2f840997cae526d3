"""The command-line runner writes a job's result and refuses to replace output unasked."""

from __future__ import annotations

import os

import pytest

from cartwheel import run
from cartwheel.operators.baskets import build_baskets
from cartwheel.operators.mining import mine
from cartwheel.sources.events import read_clean_events, table_path
from tests.conftest import as_bag, data_dir


def test_runner_writes_and_protects_output(spark, scratch_dir):
    target = os.path.join(scratch_dir, "top_brands")
    assert run.main(["top_brands", data_dir("sf0.001"), "--output", target]) == 0
    written = spark.read.parquet(target)
    assert written.columns == ["rank", "brand", "rows"] and written.count() == 5
    with pytest.raises(Exception):
        run.main(["top_brands", data_dir("sf0.001"), "--output", target])
    assert run.main(["top_brands", data_dir("sf0.001"), "--output", target, "--replace", "--format", "csv"]) == 0


def test_runner_passes_job_options(spark, scratch_dir):
    target = os.path.join(scratch_dir, "rules")
    options = ["--item", "brand", "--event", "cart", "--min-size", "3", "--min-support", "0.02", "--min-confidence", "0.5"]
    assert run.main(["basket_rules", data_dir("sf0.01"), "--output", target, *options]) == 0
    baskets = build_baskets(read_clean_events(spark, table_path(data_dir("sf0.01"), "clean_event_log")), "brand", "cart", min_size=3)
    assert as_bag(spark.read.parquet(target).collect()) == as_bag(mine(baskets, 0.02, 0.5).rules.collect())
    with pytest.raises(SystemExit):
        run.main(["top_brands", data_dir("sf0.001"), "--item", "brand"])


def test_runner_knows_every_plan():
    assert {"raw_events_top_rules", "streaming_clean_events", "export_model_metrics", "rule_points"} <= set(run.JOBS)
    assert len(run.JOBS) == 86
