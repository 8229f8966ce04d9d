"""Session helpers: where jobs keep checkpoints and outputs.

Every job that writes (tables, models, stream checkpoints) writes below the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared
by all executors, so written tables and reliable checkpoints survive the
loss of any executor. Only a local session without the setting gets a
private temporary folder, which is what tests use.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spendcast import __version__

_LOCAL_DIRS: dict[str, str] = {}
_PATH_LOCKS: dict[str, threading.Lock] = {}
_PATH_LOCKS_GUARD = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh temporary folder is created once per
    application and set as the checkpoint folder; on a cluster a missing
    setting is an error, because a machine-local folder would not survive
    executor loss.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example an HDFS or object-store path)"
        )
    base = tempfile.mkdtemp(prefix="spendcast-")
    sc.setCheckpointDir(base + "/rdd-checkpoints")
    _LOCAL_DIRS[app] = base
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        base = shared_dir(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base + "/rdd-checkpoints")


def fingerprint(*parts: object) -> str:
    """Short stable hash of the given values, used to key job outputs."""
    h = hashlib.sha1()
    for p in parts:
        h.update(repr(p).encode("utf-8"))
        h.update(b"\0")
    return h.hexdigest()[:16]


def content_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash of the files at ``paths``: names, sizes and times of change.

    Spark lists and hashes them, without reading their contents.
    """
    parts = []
    for path in paths:
        files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
        total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
        parts.append(tuple(files.agg(F.count("*"), total).first()))
    return fingerprint(*parts)


def job_dir(spark: SparkSession, *paths: str) -> str:
    """Folder for finished results over the tables at ``paths``, below the shared folder.

    Keyed by the tables' contents and the library version, so a result is
    reused only while its input is the same.
    """
    return f"{shared_dir(spark)}/spendcast/jobs/{fingerprint(__version__, content_fingerprint(spark, *paths))}"


def state_dir(spark: SparkSession, *paths: str) -> str:
    """Folder for what a job has to remember between runs over the tables at ``paths``.

    Keyed by where the tables are and the library version, so files that arrive
    later are loaded on top of those loaded before.
    """
    return f"{shared_dir(spark)}/spendcast/state/{fingerprint(__version__, *paths)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        return len(spark.read.parquet(path).columns) > 0
    except Exception:
        return False


def table_written(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists).

    A write that stopped midway leaves no marker, so its partial output is
    never mistaken for a finished stage.
    """
    try:
        spark.read.text(f"{path}/_SUCCESS").columns
    except Exception:
        return False
    return path_exists(spark, path)


def path_lock(path: str) -> threading.Lock:
    """A lock per output path, so threads of one application never write the same folder at once."""
    with _PATH_LOCKS_GUARD:
        return _PATH_LOCKS.setdefault(path, threading.Lock())

