"""The jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the landed and stored tables as ``<name>.parquet``. Jobs
that store tables write them to a fresh table store under the cluster's
checkpoint folder (see :func:`loadcurve.plans.common.job_store`) and return
what they read back.
"""
