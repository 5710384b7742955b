"""Sub-profile codes and other free-text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_text(text: Column | str) -> Column:
    """Text without leading or trailing white space; NULL stays NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_profile(code: Column | str) -> Column:
    """Sub-profile code without surrounding white space, upper-cased; NULL stays NULL.

    'r1_base ' and 'R1_BASE' name the same profile.
    """
    return F.upper(strip_text(code))
