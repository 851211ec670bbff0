"""Feed reader and base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chalkline.sources.schemas import SCHEMAS
from chalkline.storage.merging import MergingTable
from chalkline.storage.scratch import RollingCheckpoint

COMPACTION_INTERVAL = 24


def read_feed(
    spark: SparkSession, table: str, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `feed_dir`, with the source table's schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(feed_dir)


class StreamJob(ABC):
    """Base class for jobs that update a stored result in `state_dir` after every micro-batch.

    When restarted with the same directory, a job resumes from its checkpoint. Spark may then replay
    the last batch, so `store` must be idempotent.
    """

    OUTPUT_MODE = "update"

    def __init__(self, state_dir: str) -> None:
        self._checkpoint_dir = f"{state_dir}/checkpoint"

    def transform(self, feed: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new or updated rows are passed to `store`."""
        return feed

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Apply one micro-batch to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def compact(self) -> None:
        """Compact each of the job's merging tables. Must not run while a batch is in progress."""
        for table in vars(self).values():
            if isinstance(table, MergingTable):
                table.compact()

    def start(
        self,
        feed: DataFrame,
        compact_every: int = COMPACTION_INTERVAL,
        **trigger: object,
    ) -> StreamingQuery:
        """Process `feed` in the background, passing `trigger` to `DataStreamWriter.trigger`.

        The job calls `compact` after every `compact_every` batches; 0 disables compaction.
        """
        batch_checkpoint = RollingCheckpoint(feed.sparkSession)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Without adaptive execution, every task would write a file into every bucket.
            aqe_enabled = (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            self.store(
                batch_df if aqe_enabled else batch_checkpoint.settle(batch_df),
                str(batch_id),
            )
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact()

        writer = (
            self.transform(feed)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .option("checkpointLocation", self._checkpoint_dir)
            .foreachBatch(process_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.result()
