"""Session settings and the shared work folder used for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings a migration job wants on every session: adaptive execution with skew splitting,
# UTC session time, ANSI casts (we always use try_* forms where a value may not convert).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "ferry", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (the cluster's shared store). Only a local-mode session
    without that setting gets a fresh private folder, which is then recorded on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc.sc()
        opt = jsc.getCheckpointDir()
        if opt.isDefined():
            root = opt.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ferry jobs")
        root = tempfile.mkdtemp(prefix="ferry-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared root for one run of one job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "ferry-runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def lasting_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder that all runs over the tables of ``base_dir`` share for ``name``, under the shared root."""
    return os.path.join(checkpoint_root(spark), "ferry-lasting", f"{name}-{sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}")


def run_apart(spark: SparkSession, jobs: dict[str, Callable], at_once: int = 4) -> dict[str, object]:
    """Results of independent Spark jobs, ``at_once`` of them at a time; one that fails gives its exception and stops no other."""
    def attempt(job: Callable) -> object:
        try:
            return job()
        except Exception as error:  # the caller reports it beside the results of the others
            return error

    # Each thread gets its own copy of the Spark properties, so jobs do not share groups or pools.
    with ThreadPoolExecutor(at_once) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(attempt), job) for name, job in jobs.items()}
        return {name: job.result() for name, job in running.items()}
