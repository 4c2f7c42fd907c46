"""Writing targets, quarantines and manifests.

All writes go to folders the caller names (normally a fresh folder under the shared checkpoint
root, see ``ferry.session.new_work_dir``). A good/reject split is written in one pass over the
input, partitioned by outcome, so the source is read once for both.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OUTCOME_COLUMN = "_outcome"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_split(df: DataFrame, reject_flag, path: str) -> tuple[str, str]:
    """Write good and rejected rows in one pass; returns (good_path, reject_path)."""
    staged = df.withColumn(OUTCOME_COLUMN, F.when(reject_flag, F.lit("reject")).otherwise(F.lit("good")))
    staged.write.mode("overwrite").partitionBy(OUTCOME_COLUMN).parquet(path)
    return os.path.join(path, f"{OUTCOME_COLUMN}=good"), os.path.join(path, f"{OUTCOME_COLUMN}=reject")


def read_written(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read a written folder; a folder that was never created (no rows) reads as empty with ``schema``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
