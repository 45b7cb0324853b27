"""Audience analytics and catalog sync on Spark.

The package turns an hourly watch log into per-title audience reports,
keeps a hosted catalog and a ranking collection in step with editor files
through fingerprint diffs, and refreshes a cast image cache through
throttled, cached lookups.  Every job is a DataFrame plan:

* ``sources``   -- table schemas, CSV / JSON / Parquet readers and sinks,
                   sync state and batched writes.
* ``functions`` -- column expressions shared by the operators (text
                   cleaning, time parsing, exact shares).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
