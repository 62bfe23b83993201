"""spotless: profile, check and clean large tables with Spark.

The package is a set of DataFrame-to-DataFrame operators:

* ``spotless.sources``   - scans and sinks (Parquet, CSV lines, rule files)
* ``spotless.functions`` - column expressions shared by the operators
* ``spotless.operators`` - profiling, sampling, checks, rule discovery and review,
  fixes, the rule engine with its change log and rollback
* ``spotless.streaming`` - incremental cleaning of landing files
* ``spotless.plans``     - end-to-end jobs over the ride-hailing tables
"""

__version__ = "0.1.0"
