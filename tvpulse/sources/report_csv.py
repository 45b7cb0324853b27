"""The audience report as one CSV file, as analysts download it.

Fields holding a comma, a double quote or a line break are quoted, with
inner quotes doubled.  Shares print with exactly one decimal.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.operators.ordering import positions

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
# The report has no nulls: every empty field reads back as ''.
NO_NULL_MARKER = "\u0000"


def _printed(df: DataFrame) -> DataFrame:
    cols = []
    for name, typ in df.dtypes:
        c = F.col(name)
        if typ == "double":
            c = F.format_string("%.1f", c)
        cols.append(c.cast("string").alias(name))
    return df.select(*cols)


def export_report_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` in its current order as exactly one CSV file under ``path``.

    Merging partitions keeps no order on a cluster, so rows are numbered where they
    lie and sorted by these numbers in the writer's task.
    The report holds one row per title, so a single writer task is bounded
    by the catalog's size, not the log's.  Returns the folder written.
    """
    numbered = _printed(df).withColumn("_at", F.monotonically_increasing_id())
    (numbered.repartition(1).sortWithinPartitions("_at").drop("_at").write.options(**CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").option("lineSep", "\n").csv(path))
    return path


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back as text, with ``position``: the 1-based
    order of each row among the data lines.  Empty fields read as ''."""
    rows = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", NO_NULL_MARKER).csv(path))
    names = rows.columns
    rows = rows.withColumn("_id", F.monotonically_increasing_id())
    out = positions(rows, [F.col("_id")], name="position").drop("_id")
    return out.select("position", *names)


def single_csv_file(path: str) -> str:
    """The one data file of an exported folder (local or mounted paths)."""
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    if len(files) != 1:
        raise RuntimeError(f"expected exactly one CSV file in {path}, found {len(files)}")
    return os.path.join(path, files[0])
