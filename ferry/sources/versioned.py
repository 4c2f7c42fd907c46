"""A table kept as numbered versions under one folder (``v=00001``, ``v=00002``, ...).

Plain Parquet has no MERGE, so a change is written as a whole new version and readers take
the highest complete one (Spark's ``_SUCCESS`` marker). Folders are listed through Hadoop's
FileSystem API, so the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm

    def _listed(self, complete_only: bool) -> list[int]:
        fs, jpath, jvm = self._fs()
        if not fs.exists(jpath):
            return []
        out = []
        for status in fs.listStatus(jpath):
            m = _VERSION.match(status.getPath().getName())
            if m and (not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
                out.append(int(m.group(1)))
        return sorted(out)

    def versions(self) -> list[int]:
        """Complete versions (Spark's commit marker present)."""
        return self._listed(complete_only=True)

    def version_path(self, version: int) -> str:
        return os.path.join(self.path, f"v={version:05d}")

    def latest_state(self) -> DataFrame | None:
        vs = self.versions()
        return self.spark.read.parquet(self.version_path(vs[-1])) if vs else None

    def write_version(self, df: DataFrame, version: int) -> int:
        """Write ``version`` into a folder that must not exist yet (nothing is ever overwritten)."""
        df.write.mode("errorifexists").parquet(self.version_path(version))
        return version

    def write_next(self, df: DataFrame) -> int:
        """Write after every existing folder, complete or left over by a stopped run."""
        vs = self._listed(complete_only=False)
        return self.write_version(df, (vs[-1] + 1) if vs else 1)
