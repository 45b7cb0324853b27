"""Tables kept as immutable numbered versions, and the sync state.

A sync never overwrites a folder that a running plan may still read: each
write goes to a new version folder, and only after it is complete is a row
appended to the table's manifest.  Readers take the newest version listed
in the manifest, so a failed write leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
])


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


class VersionedTable:
    """Versions under ``root/vNNNNNN`` with a manifest under ``root/_manifest``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest_version(self) -> int | None:
        try:
            m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest")
        except AnalysisException as err:
            if _missing(err):
                return None
            raise
        return m.agg(F.max("version")).first()[0]

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def read(self) -> DataFrame | None:
        v = self.latest_version()
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame) -> int:
        v = (self.latest_version() or 0) + 1
        df.write.mode("errorifexists").parquet(self.path(v))
        row = [(v, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/_manifest")
        return v


STATE_SCHEMA = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
])


class SyncState:
    """Slug -> fingerprint of the last saved run, with its schema version.

    A missing state, or one saved under another schema version, reads as
    empty.  A state that exists but cannot be read is an error: silently
    starting over would re-send every record.
    """

    def __init__(self, spark: SparkSession, root: str, schema_version: str):
        self.table = VersionedTable(spark, root)
        self.spark = spark
        self.schema_version = schema_version

    def read_all(self) -> DataFrame:
        df = self.table.read()
        if df is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        missing = [f.name for f in STATE_SCHEMA if f.name not in df.columns]
        if missing:
            raise ValueError(f"corrupt sync state at {self.table.root}: lacks {missing}")
        return df.select(*[F.col(f.name).cast(f.dataType) for f in STATE_SCHEMA])

    def load(self) -> DataFrame:
        return self.read_all().where(F.col("schema_version") == self.schema_version)

    def saved_at(self) -> dt.datetime | None:
        row = self.read_all().agg(F.max("saved_at")).first()
        return row[0] if row else None

    def version_matches(self) -> bool:
        """True when a state exists and was saved under this schema version."""
        return self.read_all().where(F.col("schema_version") == self.schema_version) \
            .limit(1).count() > 0

    def save(self, fingerprints: DataFrame, saved_at: dt.datetime) -> int:
        rows = fingerprints.select(
            "slug", "fingerprint", F.lit(self.schema_version).alias("schema_version"),
            F.lit(saved_at).cast("timestamp").alias("saved_at"))
        return self.table.write(rows)
