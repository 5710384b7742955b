"""Structured Streaming versions of the loads.

Sources are Parquet folders read with ``readStream``; each job keeps its
progress in a Spark checkpoint and its state in tables of a
:class:`loadcurve.sources.store.TableStore`, so a restart resumes where the
last committed micro-batch ended and never applies a run or a record twice.
"""
