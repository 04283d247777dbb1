"""botsift: bot-traffic analytics and experiment-export loading on Spark.

Subpackages:

* ``functions`` - rule sets, regular-expression compilation, date helpers,
  HTML script stripping: column expressions only.
* ``operators`` - DataFrame-to-DataFrame building blocks (normalized traffic,
  labels, reach aggregates, request verdicts, merges, quality checks,
  listing analysis).
* ``sources`` - readers of export trees, listings and JSON lines, and the
  table writers (append, overwrite, clustered, compaction, incremental).
* ``plans`` - the reports built from the operators.
* ``streaming`` - Structured Streaming forms of loading and verdicts.
* ``jobs`` - ready-to-run jobs taking ``(spark, root)``, where ``root`` is a
  folder of named Parquet tables.
"""
