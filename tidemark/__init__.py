"""GMV analytics over change-data-capture logs on Spark.

Subpackages: ``sources`` (typed readers and the Parquet store), ``operators`` (reductions, joins,
GMV and type 2 history as DataFrame functions), ``functions`` (column expressions), ``plans`` (the
named queries and jobs) and ``streaming`` (incremental folds).
"""
