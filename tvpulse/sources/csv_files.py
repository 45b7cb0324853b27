"""Editor CSV files (line-ups, settings, rank files) read as all-text tables.

Every file is read by its own header: names are trimmed and lower-cased, a
byte-order mark is dropped, and the columns may come in any order and number.
Empty cells read as '', blank lines are skipped, and every row keeps its origin:
``source_file`` and the 1-based ``line_no`` of the row within that file.
A required column that any of the files lacks is an error that names it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.functions.text import utrim_or_empty
from tvpulse.operators.joins import lookup_join
from tvpulse.operators.ordering import positions
from tvpulse.operators.records import MissingColumnsError
from tvpulse.session import materialize

BOM = "\ufeff"
MOST_COLUMNS = 128


def _cells(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Each record that isn't blank: its place, its cells in file order, and the folder's partition columns."""
    names = [f"_c{i}" for i in range(MOST_COLUMNS + 1)]
    raw = (spark.read.option("header", "false").option("multiLine", str(multi_line).lower())
           .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
           .schema(", ".join(f"{n} string" for n in names)).csv(path))
    own = [c for c in raw.columns if c not in names]
    cells = F.transform(F.array(*names), lambda c: F.coalesce(c, F.lit("")))
    rows = raw.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"), cells.alias("_cells"), *own)
    return rows.where(F.exists("_cells", lambda c: utrim_or_empty(F.replace(c, F.lit(BOM), F.lit(""))) != ""))


def read_checked_csv(spark: SparkSession, path: str, required: Sequence[str] = (),
                     multi_line: bool = True) -> DataFrame:
    """Read quoted UTF-8 CSV files under ``path`` as text columns, matched by name.

    The result has every column that some file has; where a file lacks it, it is ''.
    Of equal names in one header the first counts.  Folders named ``column=value``
    add their columns.  With ``multi_line`` (quoted fields may hold line breaks) each
    file is read whole by one task; without it large files split across tasks.
    """
    rows = materialize(_cells(spark, path, multi_line), "csv-cells")
    place = F.struct("_block", "_order")
    names = F.transform(F.min_by("_cells", place),
                        lambda c: F.lower(utrim_or_empty(F.replace(c, F.lit(BOM), F.lit("")))))
    headers = materialize(rows.groupBy("source_file").agg(F.min(place).alias("_first"), names.alias("_names")), "csv-headers")
    for name in required:
        lacking = headers.where(~F.array_contains("_names", name)).select("source_file").first()
        if lacking:
            missing = headers.where(F.col("source_file") == lacking[0]).select(
                F.array_except(F.array(*map(F.lit, required)), "_names")).first()[0]
            raise MissingColumnsError(f"missing required columns: {', '.join(missing)} in {lacking[0]}")
    columns = [r.name for r in headers.select(F.posexplode("_names").alias("at", "name")).where("name != ''")
               .groupBy("name").agg(F.min("at").alias("at")).orderBy("at", "name").collect()]
    known = lookup_join(rows, headers, ["source_file"]).where(F.struct("_block", "_order") != F.col("_first"))
    stray = F.exists(F.zip_with("_names", "_cells", lambda n, c: (n == "") & (c != "")), lambda bad: bad)
    checked = F.when(stray, F.raise_error(F.concat(F.lit("a value without a column name in "), F.col("source_file")))) \
        .otherwise(F.col("_cells"))
    cell = lambda name: F.coalesce(F.get("_cells", F.array_position("_names", name) - 1), F.lit(""))
    own = [c for c in rows.columns if c not in ("source_file", "_block", "_order", "_cells") and c not in columns]
    table = known.withColumn("_cells", checked).select(*[cell(c).alias(c) for c in columns], *own, "source_file", "_block", "_order")
    numbered = positions(table, [F.col("_block"), F.col("_order")], group_by=["source_file"], name="line_no")
    return numbered.drop("_block", "_order").withColumn("line_no", F.col("line_no").cast("long"))


def read_optional_csv(spark: SparkSession, path: str, columns: str, **options) -> DataFrame:
    """``read_checked_csv``, or an empty table of the DDL string ``columns`` where nothing lies under ``path``."""
    try:
        return read_checked_csv(spark, path, **options)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)
