"""The strict instant parser against an independent Python implementation."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadcurve.functions import parse_instant

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})")


def expected(text):
    """UTC instant of ``text`` when it is a well-formed ISO-8601 instant with offset, else None."""
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        local = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    if text[19] == "Z":
        return local
    sign = 1 if text[19] == "+" else -1
    hours, minutes = int(text[20:22]), int(text[23:25])
    if hours > 18 or minutes > 59:
        return None
    return local - sign * dt.timedelta(hours=hours, minutes=minutes)


instants = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31)).map(
    lambda d: d.replace(microsecond=0)
)
offsets = st.one_of(
    st.just("Z"),
    st.tuples(st.sampled_from("+-"), st.integers(0, 14), st.sampled_from([0, 30, 45])).map(
        lambda t: f"{t[0]}{t[1]:02d}:{t[2]:02d}"
    ),
)
well_formed = st.tuples(instants, offsets).map(lambda t: t[0].strftime("%Y-%m-%dT%H:%M:%S") + t[1])
# Made-up malformed variants of real shapes: padding, a space for 'T', date
# only, fractions, day-first, impossible days and plain junk.
malformed = st.one_of(
    well_formed.map(lambda s: " " + s),
    well_formed.map(lambda s: s.replace("T", " ")),
    well_formed.map(lambda s: s[:10]),
    well_formed.map(lambda s: s[:19] + ".5" + s[19:]),
    well_formed.map(lambda s: f"{s[8:10]}/{s[5:7]}/{s[:4]}{s[10:]}"),
    st.tuples(st.integers(2000, 2030), st.sampled_from([2, 4, 6, 9, 11])).map(lambda t: f"{t[0]}-{t[1]:02d}-31T00:00:00Z"),
    st.sampled_from(["", "n/a", "2024-13-01T00:00:00Z", "2024-02-30T10:00:00+00:00", "2024-01-01T24:00:00Z"]),
    st.none(),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.one_of(well_formed, malformed), min_size=50, max_size=200))
def test_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, h string")
    got = {r.i: r.ts for r in df.select("i", parse_instant("h").alias("ts")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected(text), text
