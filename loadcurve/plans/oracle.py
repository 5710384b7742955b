"""Reference SQL (DuckDB dialect) that states what each exact query returns.

The tests run every query on Spark and its SQL on DuckDB over the same
Parquet tables, registered as views under their names, and compare the
results. The SQL files live beside this module in ``sql/``, named after the
query. Two shorthands keep them readable and are expanded here:

- ``PARSE_INSTANT(x)``: the strict ISO-8601 instant rule (UTC timestamp or NULL).
- ``CLEAN_TEXT(x)``: ``x`` without surrounding white space.
- ``-- @calendar``: common table expressions ``school``, ``public``,
  ``calendar`` (their union) and ``by_day`` for the years 2023 and 2024.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

INSTANT_REGEX = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})"


def _parse_instant(arg: str) -> str:
    offset = (
        f"to_minutes((CASE WHEN substr({arg}, 20, 1) = '+' THEN 1 ELSE -1 END)"
        f" * (CAST(substr({arg}, 21, 2) AS INTEGER) * 60 + CAST(substr({arg}, 24, 2) AS INTEGER)))"
    )
    return (
        f"(CASE WHEN regexp_full_match({arg}, '{INSTANT_REGEX}') THEN"
        f" try_strptime(substr({arg}, 1, 19), '%Y-%m-%dT%H:%M:%S')"
        f" - (CASE WHEN substr({arg}, 20, 1) = 'Z' THEN INTERVAL 0 MINUTE ELSE {offset} END) END)"
    )


def _clean_text(arg: str) -> str:
    return f"regexp_replace({arg}, '^\\s+|\\s+$', '', 'g')"


MACROS = {"PARSE_INSTANT": _parse_instant, "CLEAN_TEXT": _clean_text}

CALENDAR_CTES = """
periods AS (
  SELECT CLEAN_TEXT(nom_vacances) AS nom, upper(CLEAN_TEXT(zone)) AS z, start_date, end_date
  FROM school_periods
),
school AS (
  SELECT CAST(d AS DATE) AS date, nom AS nom_vacances,
         bool_or(z = 'A') AS vacances_zone_a, bool_or(z = 'B') AS vacances_zone_b,
         bool_or(z = 'C') AS vacances_zone_c, false AS is_public_holiday
  FROM (
    SELECT nom, z, unnest(generate_series(CAST(greatest(start_date, DATE '2023-01-01') AS TIMESTAMP),
                                          CAST(least(end_date, DATE '2024-12-31') AS TIMESTAMP),
                                          INTERVAL 1 DAY)) AS d
    FROM periods
    WHERE z IN ('A', 'B', 'C') AND start_date IS NOT NULL AND end_date IS NOT NULL
      AND end_date >= start_date AND end_date >= DATE '2023-01-01' AND start_date <= DATE '2024-12-31'
  ) days
  GROUP BY 1, 2
),
easter AS (
  SELECT * FROM (VALUES (2023, DATE '2023-04-09'), (2024, DATE '2024-03-31')) e(year, sunday)
),
public AS (
  SELECT CASE WHEN r.month IS NOT NULL AND r.day IS NOT NULL THEN make_date(e.year, r.month, r.day)
              ELSE CAST(e.sunday + r.easter_offset AS DATE) END AS date,
         r.nom_vacances, false AS vacances_zone_a, false AS vacances_zone_b, false AS vacances_zone_c,
         true AS is_public_holiday
  FROM public_holiday_rules r CROSS JOIN easter e
),
calendar AS (
  SELECT * FROM school UNION ALL SELECT * FROM public
),
by_day AS (
  SELECT date, bool_or(vacances_zone_a) AS vacances_zone_a, bool_or(vacances_zone_b) AS vacances_zone_b,
         bool_or(vacances_zone_c) AS vacances_zone_c, bool_or(is_public_holiday) AS is_public_holiday,
         concat(CASE WHEN bool_or(vacances_zone_a) THEN '1' ELSE '0' END,
                CASE WHEN bool_or(vacances_zone_b) THEN '1' ELSE '0' END,
                CASE WHEN bool_or(vacances_zone_c) THEN '1' ELSE '0' END) AS fr_holiday,
         list_sort(list_distinct(list(nom_vacances))) AS names
  FROM calendar GROUP BY date
),"""


def _expand_macros(sql: str) -> str:
    for name, fn in MACROS.items():
        token = f"{name}("
        while token in sql:
            start = sql.index(token)
            depth, i = 0, start + len(name)
            for i in range(start + len(name), len(sql)):
                if sql[i] == "(":
                    depth += 1
                elif sql[i] == ")":
                    depth -= 1
                    if depth == 0:
                        break
            arg = sql[start + len(token) : i]
            sql = sql[:start] + fn(_expand_macros(arg)) + sql[i + 1 :]
    return sql


def expand(sql: str) -> str:
    """Expand the shorthands of one SQL text."""
    return _expand_macros(sql.replace("-- @calendar", CALENDAR_CTES))


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query whose result SQL can state."""
    return {path.stem: expand(path.read_text()) for path in sorted(SQL_DIR.glob("*.sql"))}
