"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC times, AQE re-planning, last-wins duplicate
# JSON keys (as most JSON readers behave), sessions merged before their shuffle,
# streaming state on disk, since it grows with the number of keys, and small batches
# for Python functions, since a row may be a long text.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_CONF`` to an existing session (runtime settings only)."""
    for k, v in SESSION_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app: str = "logsift", **conf: str) -> SparkSession:
    """A session with ``SESSION_CONF`` applied; extra settings as keyword args."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        b = b.config(k, v)
    return configure(b.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir``.

    Only a local session without one falls back to a fresh temporary folder;
    on a cluster an unset setting is an error, because machine-local
    folders are not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="logsift-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under ``shared_root``."""
    path = f"{shared_root(spark)}/logsift/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result under ``work_dir`` and read it back.

    Later steps then start from files that outlive any executor, and Spark knows
    their size when it chooses a join. They are packed well, since many may lie there at once.
    """
    path = work_dir(df.sparkSession, name) + "/data"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Needed by the Python data source and by Python functions of the log jobs; if the
    package is installed on the executors already, shipping a copy is harmless.
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    # Streaming sources are planned by a Python process beside the driver, which gets no archives.
    paths = [os.path.dirname(pkg_dir), *filter(None, [sc.environment.get("PYTHONPATH")])]
    sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    out_dir = tempfile.mkdtemp(prefix="logsift-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "logsift"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="logsift")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
