"""Stored tables against deliveries, on rows worked out by hand."""

import datetime as dt

from loadcurve.plans.reconcile import compare_items


def test_states_of_items(spark):
    def at(day):
        return dt.datetime(2024, 1, day)

    # Made-up rows: day 1 equal, day 2 outdated, day 3 missing, day 4 never delivered, day 5 stored twice (once right).
    stored = spark.createDataFrame(
        [(at(1), "A", 1.0), (at(1), None, None), (at(2), "A", 1.0), (at(4), "A", 1.0), (at(5), "A", 9.0), (at(5), "A", 5.0), (None, "A", 1.0)],
        "timestamp timestamp, sous_profil string, cp double")
    delivered = spark.createDataFrame(
        [(1, at(1), "A", 1.0), (2, at(1), None, None), (3, at(2), "A", 1.0), (4, at(2), "A", 2.0), (4, at(2), "A", 2.0),
         (5, at(3), "A", None), (6, at(5), "A", 5.0), (7, None, "A", 1.0)],
        "record_id long, timestamp timestamp, sous_profil string, cp double")
    rows = compare_items(stored, delivered, ["timestamp", "sous_profil"], ["cp"]).collect()
    assert {(r.timestamp.day, r.sous_profil): (r.state, r.cp, r.n_stored) for r in rows} == {
        (1, "A"): ("same", 1.0, 1),
        (1, None): ("same", None, 1),
        (2, "A"): ("changed", 2.0, 1),
        (3, "A"): ("missing", None, 0),
        (4, "A"): ("extra", None, 1),
        (5, "A"): ("same", 5.0, 2),
    }
    assert len(rows) == 6
