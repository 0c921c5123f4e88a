"""Publishing a plan's result tables so that readers only ever see a complete set.

Each successful run writes its tables under ``<out_dir>/runs/<run id>/`` and
then a ``_COMPLETE`` marker.  Run ids sort by time, and readers take the
newest run that has the marker, so a run that stops half way (or one that
found no feasible plan and wrote nothing) never replaces the last complete
set of results.  Earlier runs stay in place for audit.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

RESULT_TABLES = ("sol_alunos", "sol_priorizacao_formulario", "sol_turmas", "indicadores")
_MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame], run_id: str | None = None) -> str:
    """Write ``tables`` as Parquet under a new run folder, then mark the run complete."""
    run_id = run_id or new_run_id()
    base = f"{out_dir.rstrip('/')}/runs/{run_id}"
    for name, df in tables.items():
        df.write.mode("error").parquet(f"{base}/{name}")
    fs, marker, _ = _fs(spark, f"{base}/{_MARKER}")
    fs.create(marker, False).close()
    return run_id


def latest_complete_run(spark: SparkSession, out_dir: str) -> str | None:
    """Id of the newest run under ``out_dir`` with a completion marker."""
    fs, root, jvm = _fs(spark, f"{out_dir.rstrip('/')}/runs")
    if not fs.exists(root):
        return None
    ids = sorted((s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()), reverse=True)
    for run_id in ids:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/runs/{run_id}/{_MARKER}")):
            return run_id
    return None


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """A result table of the newest complete run, or None when no run completed."""
    run_id = latest_complete_run(spark, out_dir)
    if run_id is None:
        return None
    return spark.read.parquet(f"{out_dir.rstrip('/')}/runs/{run_id}/{name}")
