"""Physical plans: pushed filters, broadcast calendar, no Python in the hot path."""

import os

from loadcurve.plans import analytics, ingest, loads


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df = analytics.daily_temperature_summary(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<record_id:bigint,horodate:string,temperature_realisee_lissee_degc:double,temperature_normale_lissee_degc:double>" in plan
    assert "run_id" not in plan.split("ReadSchema")[1].split(">")[0]


def test_run_filter_reaches_the_page_scan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    runs = loads.tables.fetch_runs(spark, data_dir)
    run_id = loads.latest_run_id(runs, "temperature", "api")
    batch, _ = loads.api_run_batch(loads.tables.feed_pages(spark, data_dir), runs, run_id, "temperature")
    assert f"EqualTo(run_id,{run_id})" in _plan(batch)


def test_profile_jobs_have_no_python(spark, data_root):
    for job in (ingest.dedup_coefficients_by_profile, analytics.lagged_load_features, analytics.profile_stats):
        plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
        assert "EvalPython" not in plan


def test_dedup_combines_each_key_before_the_shuffle(spark):
    from loadcurve.operators.dedup import first_arrival

    # One key holds a third of the rows; the plan reduces it per task before the exchange.
    rows = [(None if i % 3 == 0 else i, i, float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, arrival long, v double")
    plan = _plan(first_arrival(df, ["k"], ["arrival"], ["v"]))
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_min_by" in plan[exchange:]


def test_revisions_do_not_multiply_the_records(spark, data_root):
    from loadcurve.plans.quality import coefficient_revisions

    df = coefficient_revisions(spark, os.path.join(data_root, "sf0.001"))
    assert "Expand" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_revisions_shuffle_the_records_once_and_sums_once(spark, scratch):
    from loadcurve.plans.quality import coefficient_revisions

    noon, one = "2024-01-01T12:00:00Z", "2024-01-01T13:00:00+01:00"  # the same instant
    rows = [  # made up for the test: copies, repeated and missing values, keys in several spellings
        (1, noon, "P", 0.0), (1, noon, "P", 0.0), (2, one, " p ", -0.0), (3, noon, "P", None), (4, noon, "P", None), (5, noon, "P", 2.0),
        (6, noon, "Q", 1.0), (6, noon, "Q", 1.0), (7, noon, None, 1.0), (8, noon, None, 1.0), (9, "noon", "P", 1.0), (10, None, "P", 1.0),
        (11, noon, "", None), (12, noon, " ", None)]
    df = spark.createDataFrame(rows, "record_id long, horodate string, sous_profil string, coefficient_ajuste double")
    df.write.parquet(f"{scratch}/coefficient_records.parquet")
    found = coefficient_revisions(spark, scratch)
    exchanges = [line for line in _plan(found).splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("", 2, 1, None, None), ("P", 5, 3, 0.0, 2.0)]


def test_coverage_parses_each_record_once(spark, scratch):
    noon, one = "2024-02-01T12:00:00Z", "2024-02-01T13:00:00+01:00"  # the same instant
    rows = [  # made up for the test: repeated, off-grid, unreadable and missing instants, keys in several spellings
        (1, noon, "P"), (1, noon, "P"), (2, one, " p "), (3, "2024-02-01T12:30:00Z", "P"), (4, "2024-02-01T12:10:00Z", "P"), (5, "noon", "P"),
        (6, None, "P"), (7, noon, None), (8, None, None), (9, "2024-03-01T12:10:00Z", "P"), (10, "2024-03-31T23:30:00Z", ""), (11, "noon", "Q")]
    df = spark.createDataFrame(rows, "record_id long, horodate string, sous_profil string").selectExpr("*", "1.0D AS coefficient_ajuste")
    df.write.parquet(f"{scratch}/coefficient_records.parquet")
    found = analytics.profile_coverage(spark, scratch)
    plan = _plan(found)
    assert plan.count("gettimestamp(") == 1 and plan.count("regexp_replace(") == 1
    assert sorted((r.sous_profil, str(r.month), r.present, r.expected) for r in found.collect()) == [
        ("", "2024-03-01", 1, 1488), ("P", "2024-02-01", 2, 1392)]
