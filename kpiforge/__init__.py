"""kpiforge: batch and streaming analytics for retail purchase logs and game session exports.

Every job is a composition of Spark DataFrame operations, so Catalyst plans it and
Spark partitions, shuffles and spills the work.  The package is laid out as:

* ``functions``  column expressions (text stripping, cost and time parsing, recodes)
* ``sources``    readers, writers and the synthetic data generator
* ``operators``  DataFrame -> DataFrame transformations (cleaning, joins, KPIs, sketches)
* ``plans``      end-to-end jobs that read inputs and write outputs
* ``streaming``  Structured Streaming versions of the KPIs and ingest jobs
* ``queries``    ready-made queries of the form ``fn(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"
