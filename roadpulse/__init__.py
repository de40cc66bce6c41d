"""roadpulse: road-sensor traffic analytics on Apache Spark.

Junction sensors report vehicle counts and mean speeds.  This package turns
those readings into a validated readings table, 5-minute congestion scores,
low-speed alerts and a nightly per-sensor report (peak hour, daily volume,
need for police intervention), using the same DataFrame operators for batch
tables and Structured Streaming.

Layout:

* ``functions``  -- Column -> Column building blocks (UTC time, exact scoring,
  report formatting, typed JSON field access).
* ``sources``    -- declared table schemas, readers and writers.
* ``operators``  -- DataFrame -> DataFrame transformations.
* ``plans``      -- runnable jobs ``job(spark, tables_dir, ...)``.
* ``streaming``  -- the live monitoring queries.
"""

__version__ = "0.1.0"
