"""Scratch space in the cluster's shared checkpoint directory."""

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from chalkline.storage.folders import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Scratch directories used by each session, keyed by the checkpoint root configured at the time.
_scratch_folders: WeakKeyDictionary[SparkSession, dict[str | None, Folder]] = (
    WeakKeyDictionary()
)


def get_checkpoint_root(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, which is required except in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return root


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root, or under a temp directory if none is set."""
    root = get_checkpoint_root(spark)
    folders = _scratch_folders.setdefault(spark, {})
    if root not in folders:
        path = (
            f"{root.rstrip('/')}/chalkline"
            if root
            else tempfile.mkdtemp(prefix="chalkline-")
        )
        folders.setdefault(root, Folder(spark, path))
    return folders[root].claim(f"{prefix}-{uuid4().hex}")


def resolve_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return `output_dir`, or a new scratch directory if none was specified."""
    return output_dir or new_scratch_dir(spark, "outputs")


def cleanup_scratch_dirs(spark: SparkSession) -> None:
    """Delete this session's `new_scratch_dir` directories, including any results stored there."""
    for folder in _scratch_folders.get(spark, {}).values():
        folder.discard_own()


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table and return a DataFrame that reads from it.

    Use this for results that are read multiple times. The table survives executor loss, and Spark
    plans downstream steps using its actual size.
    """
    spark = df.sparkSession
    return _write_and_reload(df, new_scratch_dir(spark, "settled"), spark)


class RollingCheckpoint:
    """Checkpoints successive loop states or micro-batches, retaining only the latest.

    Each checkpoint is read back in `spark`. This moves a batch out of a stateful stream's session,
    where adaptive query execution is disabled and cannot split skewed keys or rebalance files.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = Folder(spark, new_scratch_dir(spark, "iteration"))

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the previous checkpoint, which becomes unreadable."""
        name = uuid4().hex
        checkpointed_df = _write_and_reload(df, self._folder.claim(name), self._spark)
        self._folder.discard_own(keep={name})
        return checkpointed_df


def _write_and_reload(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
