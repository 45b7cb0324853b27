"""Session helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    ``spark.checkpoint.dir`` names a folder every executor can reach.  Only a
    local session without one gets a fresh private folder, so single-machine
    runs work out of the box; a cluster session without the setting is an
    error rather than a silent write to one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    Jobs that write tables (reports, sync versions, state) take such a path
    so that reruns never overwrite what another run still reads.
    """
    return f"{_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def tasks_for(table: DataFrame) -> int:
    """Number of tasks to deal the rows of a stored table out to: one per core, or more to keep each of them small.

    Spark joins small shuffled partitions to large ones by their compressed size.  That of
    narrow rows says little about the memory they take, so jobs over them ask for a number.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, 1 + table.count() // ROWS_PER_TASK)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    A reliable checkpoint survives executor loss, unlike a local one.
    """
    _checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str, by: str | None = None, buckets: int = 1) -> DataFrame:
    """Write ``df`` as a Parquet table in a new shared work folder and read it back.

    Like a checkpoint this cuts lineage and survives executor loss, and the
    read-back plan is a plain file scan: it carries none of the derived
    constraints of the plan that built the rows, which keeps later plans
    over wide, expression-heavy records small.

    What the write shuffled leaves the executors' disks when it ends, as nothing
    reads it again.  With ``by``, rows are stored in ``buckets`` by that column, so
    that grouping them by it moves none.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        if by is None:
            df.write.parquet(path)
            return spark.read.parquet(path)
        table = path.rsplit("/", 1)[1].replace("-", "_")
        df.write.bucketBy(buckets, by).option("path", path).saveAsTable(table)
        stored = spark.table(table)
        # Only the catalog's entry goes; the files stay.
        spark.sql(f"DROP TABLE {table}")
        return stored
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
