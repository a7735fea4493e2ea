"""Spreadsheet folders as Spark tables, and Spark tables as spreadsheet folders.

* ``list_inputs`` discovers files by case-sensitive name prefix and
  extension with Spark's ``binaryFile`` source (content is not read).
* ``read_workbooks`` decodes each file's first sheet, and those that continue
  it, inside the tasks (``mapInArrow``), a large one in many tasks; one bad file gives an error
  row and never stops the others.
* ``write_workbooks`` writes one workbook per group from tasks that stream
  their sorted rows, and returns a manifest of the files written.

Folders are those of Spark's own file system: a shared mount, HDFS or an
object store.  Files are written under a temporary name and renamed when
complete, so a retried or speculative task never leaves a partial workbook
under a final name.
"""

from __future__ import annotations

import decimal
import os
import sys
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from freightbook.session import make_folder, path_exists, reliable_checkpoint
from freightbook.sources import xlsx
from freightbook.sources.xlsx import SheetPart, SheetWriter, iter_sheet_parts, rows_of_part

WORKBOOK_EXTENSIONS = (".xlsx", ".xls")

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

PARTS_SCHEMA = (
    "source_file string, path string, header array<string>, error string, "
    "xml binary, strings map<int, string>, position long, before long, repeats boolean"
)

#: Bytes of workbooks (compressed) whose rows one task decodes.
BYTES_PER_TASK = 1 << 20

MANIFEST_SCHEMA = "group_key string, file_name string, row_count long, path string"


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder with a scheme, and its path there."""
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder[len("file:") :]
    return pyarrow.fs.FileSystem.from_uri(quote(folder, safe=":/@"))


def list_inputs(spark: SparkSession, folder: str, prefix: str, extensions: Sequence[str] = WORKBOOK_EXTENSIONS) -> DataFrame:
    """Files directly in ``folder`` whose name starts with ``prefix`` and ends with an extension.

    Both tests are case-sensitive.  No match, or a missing folder, gives an
    empty frame rather than an error; Spark's file source skips zero-byte
    files, which ``empty_inputs`` names.  Returns (path, file_name, length).
    """
    schema = "path string, file_name string, length long"
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", f"{prefix}*")
            .option("recursiveFileLookup", "false")
            .load(folder)
            .select("path", "length")
        )
    except Exception as exc:  # an absent folder or an empty listing
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    name = F.element_at(F.split("path", "/"), -1)
    ext_ok = None
    for ext in extensions:
        c = name.endswith(ext)
        ext_ok = c if ext_ok is None else ext_ok | c
    return files.select("path", name.alias("file_name"), "length").filter(name.startswith(prefix) & ext_ok)


def empty_inputs(spark: SparkSession, folder: str, prefix: str, extensions: Sequence[str] = WORKBOOK_EXTENSIONS) -> list[str]:
    """Names of the zero-byte files that ``list_inputs`` would list if they had content."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in listed if f.isFile() and f.getLen() == 0]
    return sorted(n for n in names if n.startswith(prefix) and n.endswith(tuple(extensions)))


_DECODED_ARROW = pa.schema(
    [
        ("source_file", pa.string()),
        ("path", pa.string()),
        ("row_no", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("cells", pa.map_(pa.string(), pa.string())),
        ("error", pa.string()),
    ]
)


_PARTS_ARROW = pa.schema(
    [
        ("source_file", pa.string()),
        ("path", pa.string()),
        ("header", pa.list_(pa.string())),
        ("error", pa.string()),
        ("xml", pa.binary()),
        ("strings", pa.map_(pa.int32(), pa.string())),
        ("position", pa.int64()),
        ("before", pa.int64()),
        ("repeats", pa.bool_()),
    ]
)


def _cut_batches(batches):
    """Cut each file's table into parts; its status, without ``xml``, comes last."""
    for batch in batches:
        for rec in batch.to_pylist():
            path, content = rec["path"], rec["content"]
            file = {"source_file": path.rsplit("/", 1)[-1], "path": path}
            try:
                header = None
                for part in iter_sheet_parts(bytes(content)):
                    if header is None:
                        header_no, names = next(rows_of_part(part))
                        header = [h if h is not None else "" for h in names]
                    # Rows count from 1 below the header.
                    part = part._replace(before=part.before - header_no, strings=list(part.strings.items()))
                    out = file | part._asdict() | {"header": header}
                    yield pa.RecordBatch.from_pylist([out], schema=_PARTS_ARROW)
                if header is None:
                    raise ValueError("empty sheet")
                status = file | {"header": header}
            except Exception as exc:  # a corrupt file is reported, not raised
                status = file | {"error": f"{type(exc).__name__}: {exc}"}
            yield pa.RecordBatch.from_pylist([status], schema=_PARTS_ARROW)


def _decode_batches(batches):
    """Decode the rows of each part, and pass on each file's status as row 0; a part that can't be read gives one too."""
    for batch in batches:
        for rec in batch.to_pylist():
            file = {"source_file": rec["source_file"], "path": rec["path"]}
            if rec["xml"] is None:
                yield pa.RecordBatch.from_pylist([file | {"row_no": 0, "header": rec["header"], "error": rec["error"]}], schema=_DECODED_ARROW)
                continue
            # Blank and repeated header names are not addressable; the first of a name wins.
            named: dict[str, int] = {}
            for i, h in enumerate(rec["header"]):
                if h != "":
                    named.setdefault(h, i)
            out = []
            try:
                part = SheetPart(rec["xml"], dict(rec["strings"]), rec["position"], rec["before"], rec["repeats"])
                for row_no, values in rows_of_part(part):
                    if row_no <= 0:  # the header
                        continue
                    cells = [(h, values[i] if i < len(values) else None) for h, i in named.items()]
                    out.append(file | {"row_no": row_no, "cells": cells})
                    if len(out) >= 10_000:
                        yield pa.RecordBatch.from_pylist(out, schema=_DECODED_ARROW)
                        out = []
            except Exception as exc:
                out.append(file | {"row_no": 0, "error": f"{type(exc).__name__}: {exc}"})
            yield pa.RecordBatch.from_pylist(out, schema=_DECODED_ARROW)


def read_workbooks(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Decode the first sheet of every listed file, and those that continue it, on the executors.

    One task reads a file and cuts its table into parts of whole rows; the
    parts are dealt to as many tasks as the files' sizes ask for.

    Returns status rows (row_no 0, with ``header`` or ``error``), which ``file_status`` reads,
    and one row per data row (row_no counted from 1 below the header) with a
    ``cells`` map from header name to text.  The decoded rows are written to
    the checkpoint folder so files are decoded once; ``sheet_rows`` keeps
    only rows of files that decoded completely.  Only file paths (listing
    metadata) pass through the driver.
    """
    listed = files.select("path", "length").collect()
    paths = [r["path"] for r in listed]
    if not paths:
        return spark.createDataFrame([], DECODED_SCHEMA)
    content = spark.read.format("binaryFile").load(paths).select("path", "content")
    content = content.repartition(max(1, len(paths)), "path")
    parts = content.mapInArrow(_cut_batches, PARTS_SCHEMA)
    tasks = len(paths) + sum(r["length"] for r in listed) // BYTES_PER_TASK
    return reliable_checkpoint(parts.repartition(tasks).mapInArrow(_decode_batches, DECODED_SCHEMA))


def file_status(decoded: DataFrame) -> DataFrame:
    """One row per decoded file: (source_file, path, header, error)."""
    status = decoded.filter(F.col("row_no") == 0).groupBy("source_file", "path")
    found = status.agg(F.max("header").alias("header"), F.min("error").alias("error"))
    return found.withColumn("header", F.when(F.col("error").isNull(), F.col("header")))


def sheet_rows(decoded: DataFrame, columns: dict[str, str], blank_as_null: bool = True, others: str | None = None) -> DataFrame:
    """Data rows with the given header names as typed columns.

    ``columns`` maps header name -> Spark type (string, long, ...); numbers are
    cast from their written text, so digits are never rounded.  With
    ``blank_as_null`` an empty text cell reads as NULL.  With ``others``, a column of that name
    holds the cells of all further headers as (key, value) texts.
    """
    ok = file_status(decoded).filter(F.col("error").isNull()).select(F.col("path").alias("_ok_path"))
    # One row for each file: joined where the rows are, as all rows of a large file share one path.
    rows = decoded.filter(F.col("row_no") > 0).join(F.broadcast(ok), F.col("path") == F.col("_ok_path"), "left_semi")
    out = []
    for name, typ in columns.items():
        raw = F.col("cells").getItem(name)
        if blank_as_null:
            raw = F.nullif(raw, F.lit(""))
        out.append((raw if typ == "string" else raw.try_cast(typ)).alias(name))
    if others:
        out.append(F.filter(F.map_entries("cells"), lambda c: ~c["key"].isin(*columns)).alias(others))
    return rows.select("source_file", "row_no", *out)


def _writer(columns: Sequence[str], out_dir: str, folder: str, name_of: Callable[[str], str]):
    """Writes sorted rows (``_group_key``, ``columns``, and perhaps ``_header`` and ``_others``) to ``folder``."""

    def write(batches):
        files, root = _file_system(folder)
        state = {"key": None, "writer": None, "stream": None, "tmp": None, "name": None, "header": None}

        def finish():
            state["writer"].close()
            state["stream"].close()
            files.move(state["tmp"], f"{root}/{state['name']}")
            return {
                "group_key": state["key"],
                "file_name": state["name"],
                "row_count": state["writer"].data_rows,
                "path": os.path.join(out_dir, state["name"]),
            }

        for batch in batches:
            done = []
            keys = batch.column("_group_key").to_pylist()
            cols = {c: batch.column(c).to_pylist() for c in columns}
            own_headers = "_header" in batch.schema.names
            for i, key in enumerate(keys):
                if state["writer"] is None or key != state["key"]:
                    if state["writer"] is not None:
                        done.append(finish())
                    header = batch.column("_header")[i].as_py() if own_headers else list(columns)
                    name = name_of(key)
                    state.update(key=key, name=name, tmp=f"{root}/{name}.tmp-{uuid.uuid4().hex}", header=header)
                    state["stream"] = files.open_output_stream(state["tmp"])
                    state["writer"] = SheetWriter(state["stream"], header)
                others = {c["key"]: c["value"] for c in batch.column("_others")[i].as_py() or []} if own_headers else {}
                state["writer"].write_row([_plain(cols[c][i]) if c in cols else others.get(c) for c in state["header"]])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=_MANIFEST_ARROW)
        if state["writer"] is not None:
            yield pa.RecordBatch.from_pylist([finish()], schema=_MANIFEST_ARROW)

    return write


_MANIFEST_ARROW = pa.schema(
    [("group_key", pa.string()), ("file_name", pa.string()), ("row_count", pa.int64()), ("path", pa.string())]
)


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def write_workbooks(
    df: DataFrame,
    out_dir: str,
    group: Column,
    order_by: Sequence[Column],
    columns: Sequence[str],
    name_of: Callable[[str], str],
    header: Column | None = None,
    others: Column | None = None,
) -> DataFrame:
    """Write one workbook per value of ``group`` and return the manifest.

    Rows beyond what a sheet holds go on in further sheets of the same workbook.

    Rows are hash-partitioned on the group and sorted within each partition,
    so each task streams its groups one after the other into their files.
    The manifest (group_key, file_name, row_count, path) is written as
    Parquet to a new ``_manifest-<id>`` folder next to the files and read
    back, so the write runs exactly once.  A workbook of the same name from
    an earlier export is replaced.

    Where groups differ in their columns, ``header`` gives the names of a
    group's columns in order, and ``others`` the cells that are not in
    ``columns``, as ``sheet_rows`` returns them.
    """
    folder = make_folder(df.sparkSession, out_dir)
    keyed = df.withColumn("_group_key", group.cast("string"))
    own = [] if header is None else ["_header", "_others"]
    if own:
        keyed = keyed.withColumns({"_header": header, "_others": others})
    parts = keyed.repartition("_group_key").sortWithinPartitions(F.col("_group_key"), *order_by)
    manifest = parts.select("_group_key", *columns, *own).mapInArrow(_writer(list(columns), out_dir, folder, name_of), MANIFEST_SCHEMA)
    manifest_path = os.path.join(out_dir, f"_manifest-{uuid.uuid4().hex[:12]}")
    manifest.write.mode("errorifexists").parquet(manifest_path)
    return df.sparkSession.read.parquet(manifest_path)


# The task-side code of this module and the codec travel with the job, so
# executors run it without the package being installed on them.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
