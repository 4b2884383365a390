"""Scratch storage in the shared folder configured by `spark.checkpoint.dir`.

Data stored there survives executor loss.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, setting it as the checkpoint directory if none is set.

    Local sessions fall back to a temporary directory; all others must configure a folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="plumeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/plumeline/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a reliable checkpoint, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(
    df: DataFrame, only: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same job.

    If `only` names a column, count only the rows where it is true.
    """
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(observation, F.count_if(only or F.lit(True)).alias("rows"))
    )
    return checkpointed_df, observation.get["rows"]
