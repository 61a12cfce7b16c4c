"""Readers for the crash extracts.

Parquet extracts are read with their declared schema, bound by column name. Comma-separated extracts are read as text, bound by header
name and cast to the declared types, so a file with reordered or extra columns
loads the same table and a counter holding junk becomes NULL instead of turning
the whole column into text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schema as S
from crashlens.sources.sinks import csv_read_options


class MissingColumnsError(ValueError):
    """An extract lacks columns its declared schema requires."""


def extract_path(folder: str, name: str, suffix: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{suffix}"


def _typed(column: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return column.cast("string")
    # try_cast: junk such as 'NA' in a counter gives NULL under ANSI mode too.
    return column.try_cast(dtype)


def conform(df: DataFrame, declared: T.StructType, table: str = "extract") -> DataFrame:
    """Select the declared columns by name, in declared order, with declared types."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    cols = []
    types = dict(df.dtypes)
    for f in declared.fields:
        src = present[f.name.lower()]
        if types[src] == f.dataType.simpleString():
            cols.append(F.col(src).alias(f.name))
        else:
            cols.append(_typed(F.col(src), f.dataType).alias(f.name))
    return df.select(*cols)


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet extract of ``folder`` read with its declared schema."""
    return read_parquet_extract(spark, extract_path(folder, name), name)


def read_parquet_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One Parquet extract, whatever its file is called, read with its declared schema.

    Declaring the schema binds columns by name and skips footer inference, so
    building a query over the extract starts no Spark job.
    """
    declared = S.SCHEMAS[name]
    df = spark.read.schema(declared).parquet(path)
    # The declared schema would read an absent column as NULL, so the first file's footer is checked.
    present = footer_columns(df)
    missing = [c for c in declared.names if present is not None and c not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    return conform(df, declared, name)


def footer_columns(df: DataFrame) -> set[str] | None:
    """Lower-case column names in the first Parquet file of ``df``, read without a Spark job; None without files."""
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    spark = df.sparkSession
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(files[0]))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
    try:
        return {f.getName().lower() for f in reader.getFileMetaData().getSchema().getFields()}
    finally:
        reader.close()


def read_csv_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One comma-separated extract with a header, bound by name, typed by declaration.

    Every field is read as text (no inference). An empty unquoted field is
    NULL, a quoted empty field is empty text, quoted text keeps its commas,
    quotes and outer blanks, and doubled quotes inside a quoted field stand
    for one quote. Declared numeric columns are cast afterwards, so a junk
    counter becomes NULL rather than turning the column into text.
    """
    raw = spark.read.options(**csv_read_options(spark, path)).option("inferSchema", "false").csv(path)
    return conform(raw, S.SCHEMAS[name], name)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Any comma-separated file with a header, column types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


@dataclass
class CrashExtracts:
    """The crash extracts, each read on first use.

    ``paths`` names where single extracts lie; the others are files of
    ``folder`` named after their table. ``fmt`` is 'parquet' or 'csv'.
    """

    spark: SparkSession
    folder: str | None = None
    fmt: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            readers = {"parquet": read_parquet_extract, "csv": read_csv_extract}
            if self.fmt not in readers:
                raise ValueError(f"unsupported extract format: {self.fmt}")
            self._cache[name] = readers[self.fmt](self.spark, self.path(name), name)
        return self._cache[name]

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.folder is None:
            raise ValueError(f"no path given for {name}")
        return extract_path(self.folder, name, self.fmt)

    @property
    def units(self) -> DataFrame:
        return self.table(S.UNITS)

    @property
    def persons(self) -> DataFrame:
        return self.table(S.PERSONS)

    @property
    def charges(self) -> DataFrame:
        return self.table(S.CHARGES)

    @property
    def damages(self) -> DataFrame:
        return self.table(S.DAMAGES)

    @property
    def endorsements(self) -> DataFrame:
        return self.table(S.ENDORSEMENTS)

    @property
    def restrictions(self) -> DataFrame:
        return self.table(S.RESTRICTIONS)

    @property
    def reports(self) -> DataFrame:
        return self.table(S.REPORTS)

    @property
    def recorders(self) -> DataFrame:
        return self.table(S.RECORDERS)
