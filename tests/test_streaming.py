"""Streaming jobs: equal to their batch counterparts, across restarts and replayed micro-batches."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from loadcurve.plans.analytics import profile_daily_totals
from loadcurve.plans.loads import apply_api_runs
from loadcurve.sources import tables
from loadcurve.sources.store import TableStore
from loadcurve.streaming.pages import stream_page_loads
from oracle_compare import diff_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _split(spark, df, order, folder, parts):
    """Write ``df`` as ``parts`` Parquet folders of consecutive ``order`` ranges."""
    bounds = df.select(F.ntile(parts).over(Window.orderBy(order)).alias("_part"), *df.columns)
    for i in range(1, parts + 1):
        bounds.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(1, parts + 1)]


def test_page_stream_equals_batch_runs_across_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    pages = tables.feed_pages(spark, data_dir)
    runs = tables.fetch_runs(spark, data_dir)
    completions = tables.fetch_completions(spark, data_dir)
    parts = _split(spark, pages, "page_id", os.path.join(scratch, "parts"), 2)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for dataset in ("temperature", "coefficient"):
        store = TableStore(spark, os.path.join(scratch, f"stream-{dataset}"))
        checkpoint = os.path.join(scratch, f"ckpt-{dataset}")
        for part in parts:
            for name in os.listdir(part):
                target = os.path.join(source, f"{os.path.basename(part)}-{name}")
                if name.endswith(".parquet") and not os.path.exists(target):
                    os.link(os.path.join(part, name), target)
            streamed = stream_page_loads(spark, source, runs, completions, store, dataset, checkpoint)
        batch = apply_api_runs(spark, data_dir, TableStore(spark, os.path.join(scratch, f"batch-{dataset}")), dataset)
        assert diff_rows(_rows(streamed), _rows(batch)) == []


def test_pages_of_one_run_in_two_deliveries_with_a_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    runs, completions = tables.fetch_runs(spark, data_dir), tables.fetch_completions(spark, data_dir)
    pages = tables.feed_pages(spark, data_dir)
    for dataset in ("temperature", "coefficient"):
        ids = [r[0] for r in runs.where(f"dataset = '{dataset}' and source = 'api'").select("run_id").orderBy("run_id").collect()]
        first, last = pages.where(F.col("run_id") == ids[0]), pages.where(F.col("run_id") != ids[0])
        # The first run's odd pages come last, so every later run has to wait for them.
        deliveries = [first.where("page_id % 2 = 0"), last, first.where("page_id % 2 = 1")]
        source, store = os.path.join(scratch, dataset), TableStore(spark, os.path.join(scratch, f"store-{dataset}"))
        for number, part in enumerate(deliveries):
            part.coalesce(1).write.mode("append").parquet(source)
            got = stream_page_loads(spark, source, runs, completions, store, dataset, os.path.join(scratch, f"ckpt-{dataset}"))
            assert number == 2 or got.count() == 0
        batch = apply_api_runs(spark, data_dir, TableStore(spark, os.path.join(scratch, f"all-{dataset}")), dataset)
        assert diff_rows(_rows(got), _rows(batch)) == []
