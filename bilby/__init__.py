"""bilby: Spark jobs for nested tweet logs and geotagged property sales.

The package is organised by layer:

* ``bilby.sources``   - declared schemas, table loading, log and CSV readers and writers
* ``bilby.functions`` - column expressions (text, time, number and array helpers)
* ``bilby.operators`` - DataFrame -> DataFrame building blocks (filters, joins,
  aggregates, ranking, sampling, features, neighbours, models, clustering)
* ``bilby.plans``     - the analysis jobs; each query takes ``(spark, root)`` where
  ``root`` is a folder of Parquet tables, and returns a DataFrame
* ``bilby.streaming`` - Structured Streaming versions of log ingestion and topic volume
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
