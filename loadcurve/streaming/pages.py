"""Keep the temperatures or coefficients table current from landed API pages, one run at a time.

Every micro-batch of pages is appended to a landing folder partitioned by
run. An API run is complete once as many of its pages have landed as its entry in
the completions table says; neither time nor the end of the stream completes it.
Complete runs are applied in ``run_id`` order, and an incomplete one holds back all
later ones. The runs that a
micro-batch completes are decoded and compared in one pass, and give the same table as
the batch load of one after the other (page scan, failure on a broken page,
first record per instant, bootstrap, then append past the mark or seven-day
look-back upsert; a full refresh replaces the table), reading only these runs'
landed pages. Each run then gets a table version of its own. The version names the run, so
a restart goes on with the next one, and no run is applied twice.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators.dedup import first_arrival
from loadcurve.plans.loads import DATASET_SCHEMAS, DATASET_TABLES, log_api_runs, table_as_changes
from loadcurve.session import use_utc, work_dir
from loadcurve.sources import tables
from loadcurve.sources.store import TableStore
from loadcurve.streaming.common import parquet_stream, run_to_end


class PageStreamLoader:
    """State and steps of one page-stream load of a dataset into a store."""

    def __init__(
        self,
        spark: SparkSession,
        runs: DataFrame,
        completions: DataFrame,
        store: TableStore,
        dataset: str,
    ):
        self.spark = spark
        self.runs = runs.where((F.col("dataset") == dataset) & (F.col("source") == "api"))
        self.store = store
        self.dataset = dataset
        self.table = DATASET_TABLES[dataset]
        self.schema = DATASET_SCHEMAS[dataset]
        self.completions = completions.groupBy("run_id").agg(F.max("page_count").alias("page_count"))
        self.landing = f"{store.root}/landed_pages/{dataset}"
        self.ledger = f"{store.root}/run_ledger/{dataset}"

    # -- state ---------------------------------------------------------------
    def landed_pages(self, runs: Column) -> DataFrame:
        """The landed pages of some runs; a page landed twice by a replayed micro-batch counts once."""
        pages = self.spark.read.parquet(self.landing).where(runs)
        values = [c for c in pages.columns if c not in ("page_id", "_batch_id")]
        return first_arrival(pages, ["page_id"], ["page_id"], values)

    def last_applied(self) -> int | None:
        """The newest applied run; runs are applied in order, so no earlier one is open.

        The table's version names it. A table that earlier releases streamed has a ledger of runs instead.
        """
        if changes := self.store.changes(self.table):
            return changes.last
        if not self.store.path_exists(self.ledger):
            return None
        return self.spark.read.schema("run_id long").parquet(self.ledger).agg(F.max("run_id")).head()[0]

    # -- steps ---------------------------------------------------------------
    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of pages to the landing folder."""
        batch.withColumn("_batch_id", F.lit(batch_id)).hint("rebalance", "run_id").write.mode("append").partitionBy("run_id").parquet(self.landing)

    def ready_runs(self) -> list[tuple[int, bool]]:
        """``(run_id, full_refresh)`` of the complete runs before the first incomplete one, in run order."""
        last = self.last_applied()
        runs = self.runs if last is None else self.runs.where(F.col("run_id") > F.lit(last))
        expected = runs.select("run_id", "full_refresh").join(self.completions, "run_id", "left")
        landed = self.spark.read.schema("page_id long, run_id long").parquet(self.landing)
        landed = landed.groupBy("run_id").agg(F.countDistinct("page_id").alias("landed"))
        complete = F.coalesce(F.coalesce("landed", F.lit(0)) >= F.col("page_count"), F.lit(False))
        state = expected.join(landed, "run_id", "left").select(
            "run_id", F.coalesce("full_refresh", F.lit(False)).alias("full_refresh"), complete.alias("complete"))
        in_order = sorted(state.collect(), key=lambda run: run["run_id"])
        return [(run["run_id"], run["full_refresh"]) for run in takewhile(lambda run: run["complete"], in_order)]

    def apply_runs(self, ready: list[tuple[int, bool]]) -> None:
        """Write the changes of all ready runs in one pass, then publish the table after each run."""
        among = F.col("run_id").between(ready[0][0], ready[-1][0])
        before = table_as_changes(self.store, self.dataset, self.store.current_version(self.table), ready[0][0])
        runs = self.runs.where(among)
        pages = self.landed_pages(among).join(runs.select("run_id"), "run_id", "left_semi")
        order = [(run_id, run_id, refresh) for run_id, refresh in ready]
        for step in log_api_runs(self.store, self.dataset, pages, runs, order, before):
            self.store.publish_list(self.table, step.table)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        self.land(batch, batch_id)
        if ready := self.ready_runs():
            self.apply_runs(ready)

    def result(self) -> DataFrame:
        return self.store.read_or_empty(self.table, self.schema)


def stream_page_loads(
    spark: SparkSession,
    pages_path: str,
    runs: DataFrame,
    completions: DataFrame,
    store: TableStore,
    dataset: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the page stream of a dataset until its source drains; return the final table."""
    use_utc(spark)
    loader = PageStreamLoader(spark, runs, completions, store, dataset)
    pages = parquet_stream(spark, pages_path, max_files_per_trigger)
    pages = pages.select([F.col(c).cast("timestamp") if c == "fetched_at" else F.col(c) for c in pages.columns])
    query = (
        pages.writeStream.foreachBatch(loader.on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return loader.result()


def _stream_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    use_utc(spark)
    root = work_dir(spark, f"stream_{dataset}_pages")
    return stream_page_loads(
        spark,
        tables.table_path(data_dir, "feed_pages"),
        tables.fetch_runs(spark, data_dir),
        tables.fetch_completions(spark, data_dir),
        TableStore(spark, f"{root}/store"),
        dataset,
        f"{root}/checkpoint",
    )


def stream_temperature_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperatures table after streaming every landed temperature page, runs applied in order."""
    return _stream_dataset(spark, data_dir, "temperature")


def stream_coefficient_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coefficients table after streaming every landed coefficient page, runs applied in order."""
    return _stream_dataset(spark, data_dir, "coefficient")
