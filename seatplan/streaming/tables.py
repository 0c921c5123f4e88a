"""Versioned Parquet tables for stream state and results.

A micro-batch writes a complete new version ``v=<batch id>`` of a table and
then a ``_COMPLETE`` marker; readers take the newest complete version.  When
a query restarts from its checkpoint and replays a batch, the replay writes
the same version again (overwriting the unfinished attempt), so no form is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMPLETE"


class VersionedTable:
    """A table stored as ``<path>/v=<version>/`` snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _p(self, suffix: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{suffix}" if suffix else self.path)

    def _fs(self):
        return self._p("").getFileSystem(self._conf)

    def versions(self) -> list[int]:
        fs = self._fs()
        root = self._p("")
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(self._p(f"{name}/{_MARKER}")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read_before(self, version: int) -> DataFrame | None:
        """The newest complete version older than ``version`` (what a replayed batch builds on)."""
        older = [v for v in self.versions() if v < version]
        return self.read(older[-1]) if older else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def write(self, df: DataFrame, version: int) -> None:
        target = f"{self.path}/v={version}"
        df.write.mode("overwrite").parquet(target)
        self._fs().create(self._p(f"v={version}/{_MARKER}"), True).close()
