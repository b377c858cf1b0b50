"""Job definitions. Each job reads tables from a data directory and returns a DataFrame.

A job is called as ``job(spark, data_dir)`` and treats that directory as read-only. Jobs that write
data also take a ``work_dir``. Reusing a ``work_dir`` resumes from its existing state; if none is
given, a new directory is created under ``spark.checkpoint.dir``. A ``work_dir`` can in turn be
used as the ``data_dir`` of any report.

If ``thresholds`` is omitted, jobs use those stored in the data directory, defaulting to 3 bikes
and 3 docks.

``sql/`` contains the reference SQL queries that most jobs are tested against.
"""
