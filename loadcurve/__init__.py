"""Half-hourly weather, load-profile and holiday features on Spark.

The package turns landed API pages and bulk exports of temperature readings
and electricity load-profile coefficients, plus school-holiday periods and
public-holiday rules, into a half-hourly feature table for load forecasting.

Layout:

- ``functions``: column expressions (timestamp parsing, date parts, holiday codes).
- ``sources``: readers for the stored tables and landed pages, the paged API
  data source, and a versioned table store with atomic publishing.
- ``operators``: DataFrame-to-DataFrame building blocks (de-duplication,
  calendars, feature joins, incremental loads, time-series helpers).
- ``plans``: the jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
