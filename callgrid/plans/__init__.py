"""Named report queries and whole jobs.

Every query is a function of ``(spark, table_dir)`` returning a DataFrame,
where ``table_dir`` is the folder holding one Parquet dataset per table.
Modules: ``calls`` and ``call_jobs`` (call exports), ``subscribers``,
``listings``, ``tacos`` and ``people``.  Reference SQL for checking a query
against an independent engine sits beside the code in ``sql/``.
"""
