"""A key/value table as one JSON object document, e.g. the image cache file.

Writing streams the members through a single writer task in key order, so
the document is never held whole in memory; each member is rendered on the
executors and only its position is computed with a distributed rank.
Nulls are kept as JSON null and '' as an empty string.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvpulse.operators.ordering import positions

KV_SCHEMA = T.StructType([T.StructField("key", T.StringType()),
                          T.StructField("value", T.StringType())])


def write_keyed_json(df: DataFrame, path: str) -> str:
    """Write ``(key, value)`` rows as one UTF-8 JSON object under ``path``."""
    member = F.regexp_extract(F.to_json(F.create_map(F.col("key"), F.col("value"))),
                              r"(?s)\A\{(.*)\}\z", 1)
    numbered = positions(df.select("key", "value"), [F.col("key")], name="_pos")
    body = numbered.select(
        F.lit(1).alias("_part"), F.col("_pos"),
        F.when(F.col("_pos") == 1, member).otherwise(F.concat(F.lit(","), member)).alias("value"))
    spark = df.sparkSession
    ends = spark.createDataFrame([(0, 0, "{"), (2, 0, "}")], "_part int, _pos int, value string")
    lines = ends.unionByName(body).repartition(1).sortWithinPartitions("_part", "_pos").select("value")
    lines.write.option("lineSep", "\n").text(path)
    return path


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a document written by ``write_keyed_json``; a missing path is empty."""
    try:
        docs = spark.read.text(path, wholetext=True)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], KV_SCHEMA)
        raise
    parsed = docs.select(F.explode(F.from_json(F.col("value"), "map<string,string>")))
    return parsed.select(F.col("key"), F.col("value"))
