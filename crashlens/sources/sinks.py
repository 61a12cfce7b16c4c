"""Writers for result tables: one folder per result, replaced on every write.

Results go out as CSV (with a header), JSON, Parquet or ORC. CSV is written
so that it reads back exactly: fields are quoted when needed, quotes are
doubled, outer blanks are kept, NULL is an empty unquoted field and an empty
text is an empty quoted field.

``single_file=True`` produces exactly one part file, which consumers of reports
expect. CSV and JSON are written by many tasks, whose files are then joined by
the file system (HDFS joins them without reading them, a local disk copies
them). Parquet and ORC files can't be joined and object stores can't join any,
so there one task writes all rows; large results should be written with
``single_file=False`` there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "json", "parquet", "orc")

# Timestamps keep microseconds and their UTC offset; the text formats' defaults keep milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT}
_CSV_COMMON = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
# An empty text is written as a quoted empty field. On reading, the parser
# turns an unquoted empty field into NULL by itself and a quoted one into
# ``emptyValue``; ``nullValue`` is set to a marker no real field holds so that
# Spark does not also map the empty text to NULL.
_READ_NULL_MARKER = "\u0000\u0001null\u0001\u0000"
_CSV_WRITE = {**_CSV_COMMON, "emptyValue": '""'}
CSV_READ_OPTIONS = {
    **_CSV_COMMON,
    "nullValue": _READ_NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def csv_read_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Options to read the CSV files at ``path``, by many tasks per file unless a field holds a line break.

    A record that goes on after a line break leaves a quote open, so its first line
    has an odd number of quotes. The lines are searched for one in parallel.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    broken = spark.read.text(path).where(quotes % 2 == 1).limit(1).count() > 0
    return {**CSV_READ_OPTIONS, "multiLine": str(broken).lower()}


def _check_format(fmt: str) -> str:
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported result format {fmt!r}; use one of {', '.join(FORMATS)}")
    return fmt


def _joining_file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the one that can join files there, or None if there is none."""
    jvm, folder = spark._jvm, spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    # On a local disk, the layer that keeps checksums can't join files; the one below can.
    below = files.getRawFileSystem() if files.getScheme() == "file" else files
    able = below.hasPathCapability(folder, jvm.org.apache.hadoop.fs.CommonPathCapabilities.FS_CONCAT)
    return files, below if able else None


def _part_files(files, folder) -> list:
    return sorted((f for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")), key=lambda f: f.getPath().getName())


def _write_joined(df: DataFrame, path: str, fmt: str, options: dict[str, str], files, joiner) -> None:
    """Replace ``path`` with one text file: the tasks' files in their order, after the header if there is one.

    The folder is marked as complete at the end only.
    """
    spark = df.sparkSession
    unmarked = {**options, "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    df.write.mode("overwrite").format(fmt).options(**{**unmarked, "header": "false"}).save(path)
    parts = _part_files(files, folder)
    if fmt == "csv":
        names = {f.getPath().getName() for f in parts}
        spark.createDataFrame([], df.schema).coalesce(1).write.mode("append").format(fmt).options(**unmarked).save(path)
        parts = [f for f in _part_files(files, folder) if f.getPath().getName() not in names] + parts
    name = parts[0].getPath()
    filled = [f.getPath() for f in parts if f.getLen()]
    if len(parts) > 1:
        joined = spark._jvm.org.apache.hadoop.fs.Path(folder, "_joined")
        joiner.create(joined).close()
        if filled:
            sources = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Path, len(filled))
            for i, part in enumerate(filled):
                sources[i] = part
            joiner.concat(joined, sources)
        for part in parts:
            files.delete(part.getPath(), False)
        if not joiner.rename(joined, name):
            raise OSError(f"cannot rename {joined} to {name}")
    files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")).close()


def write_result(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    sort_by: list[str | Column] | None = None,
    single_file: bool = True,
) -> None:
    """Replace the folder ``path`` with ``df`` in ``fmt``; rows sorted by ``sort_by`` within each file."""
    fmt = _check_format(fmt)
    options = {"csv": _CSV_WRITE, "json": _JSON_OPTIONS}.get(fmt, {})
    if single_file and fmt in ("csv", "json"):
        files, joiner = _joining_file_system(df.sparkSession, path)
        if joiner is not None:
            _write_joined(df.orderBy(*sort_by) if sort_by else df, path, fmt, options, files, joiner)
            return
    out = df.repartition(1) if single_file else df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").format(fmt).options(**options).save(path)


def read_result(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_result`` back with the given column types."""
    fmt = _check_format(fmt)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**csv_read_options(spark, path))
    elif fmt == "json":
        reader = reader.options(**_JSON_OPTIONS)
    return reader.load(path)


def export_table(spark: SparkSession, df: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Write ``df`` as one part file (replacing the folder) and return it read back."""
    write_result(df, path, fmt)
    return read_result(spark, path, fmt, df.schema)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and were written to the end."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    return sorted(f.getPath().getParent().toString() for f in marks.getFileSystem(conf).globStatus(marks) or [])
