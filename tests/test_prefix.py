"""The bucketed running maximum against a straightforward loop."""

import random

from pyspark.sql import functions as F

from loadcurve.operators.prefix import running_max_before


def _loop(rows, initial):
    state, out = initial, {}
    for order, value, reset in sorted(rows):
        out[order] = None if reset else state
        if reset:
            state = value
        elif value is not None:
            state = value if state is None else max(state, value)
    return out


def test_bucketed_scan_matches_loop(spark):
    rng = random.Random(1)
    for n, per_bucket, initial in ((1, 10, None), (50, 7, 3), (400, 13, None), (400, 1000, 50)):
        rows = [
            (i * 3 + 1, None if rng.random() < 0.2 else rng.randint(0, 100), rng.random() < 0.05) for i in range(n)
        ]
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "o long, v long, r boolean")
        init = None if initial is None else F.lit(initial)
        got = {r.o: r.max_before for r in running_max_before(df, "o", "v", "r", init, rows_per_bucket=per_bucket).collect()}
        want = _loop(rows, initial)
        # A reset row's own mark is irrelevant (it replaces); compare the others.
        resets = {o for o, _, r in rows if r}
        assert {o: v for o, v in got.items() if o not in resets} == {o: v for o, v in want.items() if o not in resets}
