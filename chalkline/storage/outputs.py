"""Publish results as UTF-8 CSV with a header row and empty fields for nulls."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from chalkline.storage.scratch import resolve_output_dir
from chalkline.storage.tables import StoredTable


@dataclass(frozen=True)
class Output:
    """Name, schema and sort order of an output. A `dated` output is stored per run date."""

    name: str
    schema: str
    sort_by: tuple[str, ...] = ()
    dated: bool = False


def build_columns_ddl(columns: Iterable[str], dtype: str) -> str:
    """Build a DDL string for columns that share a data type."""
    return ", ".join(f"{name} {dtype}" for name in columns)


class OutputFolder:
    """A job's output directory. Defaults to a new scratch directory if `path` is empty.

    Publishing atomically replaces the previous output with the same name and, if dated, run date.
    Set `date_all` to store every output per run date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        run_date: date | None = None,
        *,
        date_all: bool = False,
    ) -> None:
        self.spark = spark
        self.path = resolve_output_dir(spark, path)
        self.run_date = run_date or datetime.now(UTC).date()
        self._date_all = date_all

    def table(self, output: Output) -> StoredTable:
        """Return the stored table that backs an output."""
        suffix = (
            f"_{self.run_date.isoformat()}" if output.dated or self._date_all else ""
        )
        path = f"{self.path}/{output.name}{suffix}"
        return StoredTable(self.spark, path, output.schema, file_format="csv")

    def publish(self, output: Output, df: DataFrame, run_id: str = "") -> DataFrame:
        """Write `df` and return the data read back with the output's schema."""
        sorted_df = df.orderBy(*output.sort_by) if output.sort_by else df
        return self.table(output).replace(sorted_df, [run_id] if run_id else [])

    def is_finished(self, output: Output, run_id: str) -> bool:
        """Return whether the run `run_id` has committed this output."""
        return run_id in self.table(output).manifest().batches
