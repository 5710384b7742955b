"""Strict parsing of the feeds' ISO-8601 instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An instant as delivered by the feeds: date, 'T', time to the second, then
# 'Z' or a signed hours:minutes offset. Anything else is not an instant.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 instant with offset into a UTC timestamp.

    Text in any other shape (surrounding spaces, a space for 'T', date only,
    fractions of a second, day-first) and impossible dates give NULL instead
    of failing, so a bad record keeps its row. The same instant written with
    different offsets gives the same timestamp.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(INSTANT_PATTERN), F.try_to_timestamp(c, F.lit(INSTANT_FORMAT)))
