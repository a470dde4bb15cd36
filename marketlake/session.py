"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import functools
import hashlib
import io
import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

from marketlake.sources import fs

# Settings every job relies on.  Shuffle partitions are a local default; on a
# cluster size them to the data (about 128-256 MB of shuffle per partition).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per order) lives in RocksDB on local disk and
    # in the checkpoint, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "marketlake",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  Only a local session without it
    gets a fresh folder of its own, which is then also set as checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            folder = current.get()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="marketlake-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def lake_root(spark: SparkSession, source_dir: str, name: str = "lake") -> str:
    """A stable work folder for jobs reading ``source_dir``.

    Reruns over the same source land in the same folder, which is what makes
    restartable jobs resume instead of starting over.
    """
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/marketlake/{digest}/{name}"


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


@functools.lru_cache(maxsize=1)
def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in sorted(os.walk(root)):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    data = buf.getvalue()
    return data, hashlib.sha1(data).hexdigest()[:16]


def package_digest() -> str:
    """A digest of this package's source as loaded by this process."""
    return _package_zip()[1]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would).

    Jobs that run Python inside tasks (file listing, footer reads, moves) call
    it first.  The package is zipped, written to the shared folder and added
    to the context once.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        key = sc.applicationId
        if key in _SHIPPED:
            return
        data, digest = _package_zip()
        path = f"{shared_dir(spark)}/marketlake/py/marketlake-{digest}.zip"
        if not fs.exists(spark, path):
            fs.write_bytes(spark, path, data)
        sc.addPyFile(path)
        _SHIPPED.add(key)
