"""Call analytics on Spark.

Batch and streaming reports over call export logs, plus the relational
operators (filters, joins, grouped aggregates, top-k, layouts) used on
subscriber, listing, taco-order and people tables.  Everything is a
DataFrame expression that Catalyst plans and Spark runs in parallel.

Subpackages:

* ``functions`` - column expressions (minute grids, weekdays, strict time
  parsing, line classification).
* ``sources``   - readers for export files and the stored tables.
* ``operators`` - reusable DataFrame operators (joins, aggregates, ranking,
  layouts, reshaping).
* ``plans``     - the named report queries, each a function of
  ``(spark, table_dir)``, and the whole jobs.
* ``llm``       - preparing text corpora for language-model training (optional).
* ``streaming`` - Structured Streaming versions of the call and order reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
