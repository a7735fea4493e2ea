"""Landing the operational tables as typed Parquet snapshots.

Each table is read from the source (a JDBC database in parallel ranges of
its integer first column, or a Parquet export), checked against its
declared schema, and written as a snapshot that replaces the previous one.
Values, NULLs and repeated rows are kept exactly.  Rows are
counted while they are written, so a live table is read once, and again in the
written snapshot.  The snapshots can be read as a source of the other jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freightbook.session import work_dir
from freightbook.sources.schemas import SCHEMAS, TABLES
from freightbook.sources.tables import ParquetSource, read_table


def snapshot_table(spark: SparkSession, source, name: str, target_root: str) -> tuple[str, int, int]:
    """Read, check and write one table; returns (name, rows read, rows written)."""
    df = read_table(spark, source, name)
    declared = [f.name for f in SCHEMAS[name].fields]
    typed = df.select(*declared)
    path = ParquetSource(target_root).path(name)
    scanned = Observation()
    typed.observe(scanned, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows_read = scanned.get["rows"]
    rows_written = spark.read.parquet(path).count()
    if rows_read != rows_written:
        raise RuntimeError(f"snapshot of {name} holds {rows_written} rows, the source {rows_read}")
    return name.lower(), rows_read, rows_written


def ingest_tables(spark: SparkSession, source, target_root: str, tables=TABLES) -> DataFrame:
    """Snapshot every table and return (table_name, rows_read, rows_written)."""
    counts = [snapshot_table(spark, source, name, target_root) for name in tables]
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_written long")


def freight_table_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the twelve freight tables of ``source_dir`` into a fresh folder."""
    return ingest_tables(spark, source_dir, work_dir(spark, "snapshots")).orderBy(F.col("table_name"))
