"""Look up and read tables in the source directory."""

from collections.abc import Collection, Mapping
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.delimited import read_delimited
from chalkline.sources.loaded import read_loaded_rows, get_source_table
from chalkline.sources.schemas import (
    DELIVERED_SCHEMAS,
    SCHEMAS,
    SchemaMismatchError,
    enforce_schema,
    get_schema_ddl,
)
from chalkline.storage.folders import Folder
from chalkline.storage.tables import StoredTable

_SEPARATORS = {".csv": ",", ".tsv": "\t"}


class Sources:
    """Catalog of source tables, accessed by name: `sources["school_base"]`.

    Tables are resolved in `source_dir` in this order: a file or directory named `<name>.parquet`,
    `<name>.csv` or `<name>.tsv`, then a `<name>` directory written by a loader. DataFrames passed
    in `tables` override stored tables, and `files` maps precomputed results to their CSV paths.
    Accessing a table that is missing a declared column raises `SchemaMismatchError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        tables: Mapping[str, DataFrame] | None = None,
        files: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.files = dict(files or {})
        self._folder = Folder(spark, source_dir)
        self._given = dict(tables or {})
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._tables:
                self._tables[name] = self._read(name)
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy of these sources with the given `tables` overridden."""
        sources = Sources(
            self.spark, self._folder.path, self._given | tables, self.files
        )
        sources._tables = {
            name: df for name, df in list(self._tables.items()) if name not in tables
        }
        return sources

    def check(self, name: str) -> None:
        """Raise `SchemaMismatchError` early, even for type mismatches that would fail mid-job."""
        expected_schema = get_schema_ddl(self[name])
        if name not in {*self._given, *self.files} and self._suffix(name) == ".parquet":
            enforce_schema(
                self.spark.read.parquet(*self._paths(name)), expected_schema, name
            )

    def fingerprint(self, names: Collection[str]) -> str:
        """Return a hash that changes when a file in these tables is added, removed or rewritten.

        Changes to a DataFrame override cannot be detected, so it yields a new value on every call.
        """
        if self._given.keys() & names:
            return uuid4().hex
        paths = [path for name in names for path in self._paths(name)]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def _read(self, name: str) -> DataFrame:
        if name in self._given:
            return enforce_schema(self._given[name], SCHEMAS[name], name)
        if name in self.files:
            return read_delimited(self.spark, self.files[name], DELIVERED_SCHEMAS[name])
        suffix = self._suffix(name)
        path = self._folder.path_of(name + suffix)
        if suffix == ".parquet":
            return _require_all_columns(
                self.spark.read.schema(SCHEMAS[name]).parquet(path), name
            )
        if suffix in _SEPARATORS:
            return read_delimited(
                self.spark, path, SCHEMAS[name], separator=_SEPARATORS[suffix]
            )
        return read_loaded_rows(self._loaded(name), name)

    def _paths(self, name: str) -> list[str]:
        if name in self.files:
            return [self.files[name]]
        suffix = self._suffix(name)
        return (
            [self._folder.path_of(name + suffix)]
            if suffix
            else self._loaded(name).locations()
        )

    def _loaded(self, name: str) -> StoredTable:
        return get_source_table(self.spark, self._folder.path, name)

    def _suffix(self, name: str) -> str:
        for suffix in (".parquet", *_SEPARATORS):
            if self._folder.holds(name + suffix):
                return suffix
        if self._loaded(name).locations():
            return ""
        raise FileNotFoundError(f"no table {name} in {self._folder.path}")


def _require_all_columns(df: DataFrame, name: str) -> DataFrame:
    """Return `df`, or raise if its first file lacks a column, which Spark would fill with nulls.

    Like schema inference, this reads only that file's Parquet footer, but it starts no Spark job.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if len(files):
        path_cls, reader_cls = (
            getattr(spark._jvm, f"org.apache.{class_name}")
            for class_name in ("hadoop.fs.Path", "parquet.hadoop.ParquetFileReader")
        )
        footer = reader_cls.readFooter(
            spark._jsc.hadoopConfiguration(), path_cls(unquote(files[0]))
        )
        file_schema = footer.getFileMetaData().getSchema()
        if missing := [
            column for column in df.columns if not file_schema.containsField(column)
        ]:
            raise SchemaMismatchError(
                f"{name}: {'; '.join(f'{column} is missing' for column in missing)}"
            )
    return df
