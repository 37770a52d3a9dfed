"""shelfcast: retail back-office data jobs on Apache Spark.

Start with :mod:`shelfcast.session` (session settings and shared folders),
then the jobs in :mod:`shelfcast.plans` and :mod:`shelfcast.streaming`; each
takes ``(spark, tables_dir)`` and returns a DataFrame.  The building blocks
live in :mod:`shelfcast.operators` (DataFrame to DataFrame),
:mod:`shelfcast.sources` (scans, sinks, snapshots, notifications) and
:mod:`shelfcast.functions` (column helpers and the per-series learner).
"""
