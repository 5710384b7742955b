"""Approximate queries stay within their stated error against exact answers."""

import math
import os
from collections import defaultdict

from loadcurve.plans import analytics
from loadcurve.plans.common import deduped_temperatures, parsed_coefficients, profile_series
from loadcurve.functions import clean_profile
from pyspark.sql import functions as F


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    want = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - want) for r in ranks) <= 0.01 * n


def test_distinct_profiles_per_day(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.day: r.n_profiles for r in analytics.approx_distinct_profiles_per_day(spark, data_dir).collect()}
    exact = (
        parsed_coefficients(spark, data_dir)
        .select(F.to_date("timestamp").alias("day"), clean_profile("sous_profil").alias("p"))
        .where("day IS NOT NULL AND p IS NOT NULL")
        .groupBy("day")
        .agg(F.count_distinct("p").alias("n"))
    )
    want = {r.day: r.n for r in exact.collect()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.1 * want[d] for d in want)


def test_monthly_temperature_quantiles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = analytics.approx_temperature_quantiles(spark, data_dir).collect()
    values = defaultdict(list)
    for r in deduped_temperatures(spark, data_dir).where("timestamp IS NOT NULL AND trl IS NOT NULL").collect():
        values[r.timestamp.date().replace(day=1)].append(r.trl)
    assert {r.month for r in rows} == set(values)
    for r in rows:
        assert r.n == len(values[r.month])
        for q, v in ((0.05, r.p05), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert _rank_ok(values[r.month], q, v), (r.month, q)


def test_profile_quantiles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = analytics.approx_profile_quantiles(spark, data_dir).collect()
    values = defaultdict(list)
    for r in profile_series(spark, data_dir).where("sous_profil IS NOT NULL AND cp IS NOT NULL").collect():
        values[r.sous_profil].append(r.cp)
    assert {r.sous_profil for r in rows} == set(values)
    for r in rows:
        assert r.n == len(values[r.sous_profil])
        assert _rank_ok(values[r.sous_profil], 0.5, r.p50) and _rank_ok(values[r.sous_profil], 0.99, r.p99)
