"""Session settings and the shared work folder for lineage cuts and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime broadcast decisions,
# partition coalescing, skew-join splitting), UTC wall-clock times and ANSI-safe parsing.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[8]", app_name: str = "panelspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must be shared storage named in ``spark.checkpoint.dir``; a
    machine-local temporary folder would be invisible to other executors, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    folder = tempfile.mkdtemp(prefix="panelspark-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    path = root.rstrip("/") + f"/panelspark-work/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_path(path: str) -> str:
    """A filesystem path for Python code on executors (strips a 'file:' scheme).

    Paths of other storage are an error: files written there by local means would be lost.
    """
    if "://" in path and not path.startswith("file:"):
        raise ValueError(f"{path} is not a folder that executors can open as local files")
    return path[len("file:"):] if path.startswith("file:") else path


_SHIPPED: dict[tuple[int, str], bool] = {}


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by the session's Python workers (once per session).

    Jobs that run Python on executors (decoding, file writers, lookups) pickle references to
    functions of this package; the package is zipped on the driver and handed to
    ``addPyFile``, which distributes it to every executor.
    """
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (id(spark.sparkContext), package_dir)
    if _SHIPPED.get(key):
        return
    parent, name = os.path.split(package_dir)
    folder = tempfile.mkdtemp(prefix="panelspark-ship-")
    archive = os.path.join(folder, f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED[key] = True


def materialize(df):
    """Write ``df`` to the session's checkpoint folder and return a DataFrame reading it.

    This cuts the lineage (a lost executor no longer recomputes everything upstream) and fixes
    the rows for plans that read them twice, such as exact numbering by partition offsets.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_columns(df):
    """Like ``materialize``, but as Parquet, so that later passes over many rows read only the columns they need.

    The files stay in the work folder. Column names must differ by more than case.
    """
    path = work_dir(df.sparkSession, "stored") + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
