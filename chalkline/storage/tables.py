"""Versioned tables with atomic commits.

Each write goes to a new `version=<n>` directory and is committed by creating a manifest in it. The
latest manifest lists the directories that make up the table. Nothing is overwritten, so an
interrupted job leaves the previous snapshot intact.

Replacing a table moves all other versions into `_superseded`, which Spark's readers skip, so
reading the table directory returns only the new rows. Nothing is deleted from `_superseded`.
After any other write, an active reader's snapshot stays available for at least the table's
`retention`. Only then does a writer delete expired versions, and only those it wrote itself.
"""

import json
import logging
import time
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.schemas import column_types, enforce_schema
from chalkline.storage.folders import Folder

log = logging.getLogger(__name__)

RETENTION = timedelta(hours=24)

_MANIFEST_FILE = "_manifest.json"
_SUPERSEDED_MARKER = "_superseded"
_VERSION_PREFIX = "version="

_CSV_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    # Empty fields are always null; a custom nullValue preserves a quoted "" as an empty string.
    "csv": {**_CSV_DIALECT, "multiLine": True, "mode": "FAILFAST", "nullValue": "\0"},
}


@dataclass(frozen=True)
class Manifest:
    """A table's data directories and the names of its committed batches."""

    parts: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    n_buckets: int | None = None


class StoredTable:
    """A Parquet or CSV table with a declared schema, for a single writer and concurrent readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        file_format: str = "parquet",
        partition_by: str | None = None,
        retention: timedelta = RETENTION,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._format = file_format
        self._partition_by = partition_by
        self._retention = retention.total_seconds()
        self._unused_since: dict[str, float] = {}

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one if nothing has been committed."""
        for version in sorted(
            self._versions(), key=_parse_version_number, reverse=True
        ):
            manifest_path = f"{version}/{_MANIFEST_FILE}"
            if self._folder.holds(manifest_path):
                return Manifest(**json.loads(self._folder.read_text(manifest_path)))
        return Manifest()

    def locations(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return [self._folder.path_of(part) for part in self.manifest().parts]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read(self.manifest().parts)

    def replace(self, df: DataFrame, batches: Iterable[str] = ()) -> DataFrame:
        """Replace the table's contents with `df` and return the data read back."""
        version = self._write(df)
        self._commit(version, Manifest([version], list(batches)))
        for old_version in self._versions() - {version}:
            self._folder.move_into(_SUPERSEDED_MARKER, old_version)
        return self._read([version])

    def append(self, df: DataFrame, batches: Iterable[str]) -> None:
        """Append `df` and record its source batches in the manifest."""
        previous = self.manifest()
        version = self._write(df)
        self._commit(
            version, Manifest([*previous.parts, version], [*previous.batches, *batches])
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace only the partitions present in `df` (dynamic partition overwrite)."""
        previous = self.manifest()
        version = self._write(df)
        latest_dirs = self._by_partition([*previous.parts, version])
        self._commit(version, Manifest(sorted(latest_dirs.values()), previous.batches))

    def _by_partition(self, parts: Iterable[str]) -> dict[str, str]:
        """Map each partition in `parts` to its directory, using the last if there are several."""
        partition_dirs = (path for part in parts for path in self._partitions_in(part))
        return {path.partition("/")[2]: path for path in partition_dirs}

    def _partitions_in(self, part: str) -> list[str]:
        if "/" in part:
            return [part]
        prefix = f"{self._partition_by}="
        return [
            f"{part}/{name}"
            for name in self._folder.entries(part)
            if name.startswith(prefix)
        ]

    def _versions(self) -> set[str]:
        return {
            name for name in self._folder.entries() if name.startswith(_VERSION_PREFIX)
        }

    def _next_number(self) -> int:
        return max(map(_parse_version_number, self._versions()), default=0) + 1

    def _write(self, df: DataFrame) -> str:
        version = f"{_VERSION_PREFIX}{self._next_number()}"
        enforce_schema(df, self.schema, self._folder.path).write.save(
            self._folder.claim(version),
            self._format,
            partitionBy=self._partition_by,
            **_WRITE_OPTIONS[self._format],
        )
        return version

    def _commit(self, version: str, manifest: Manifest) -> None:
        self._folder.create_text(
            f"{version}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
        log.info("wrote %s", self._folder.path_of(version))
        now = time.monotonic()
        in_use = {part.partition("/")[0] for part in manifest.parts}
        unused = self._folder.own() - in_use - {version}
        self._unused_since = {
            name: self._unused_since.get(name, now) for name in unused
        }
        expired = {
            name for name in unused if now - self._unused_since[name] >= self._retention
        }
        self._folder.discard_own(keep=self._folder.own() - expired)

    def _read(self, parts: Sequence[str]) -> DataFrame:
        columns = column_types(self.schema)
        if not parts:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        options = dict(_READ_OPTIONS[self._format])
        if self._partition_by:
            options["basePath"] = self._folder.path
        paths = [self._folder.path_of(part) for part in parts]
        df = self.spark.read.load(paths, self._format, self.schema, **options)
        return df.selectExpr(*columns) if self._partition_by else df


def _parse_version_number(version: str) -> int:
    return int(version.removeprefix(_VERSION_PREFIX))
