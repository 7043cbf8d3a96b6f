"""Session-level helpers: the shared folder for checkpoints and written tables.

Jobs that cut lineage or publish tables write under the folder the cluster names
in ``spark.checkpoint.dir``. That folder must be visible to every executor (HDFS,
S3, GCS, ...). Only when the setting is absent *and* Spark runs in local mode do
we create a private folder, so a laptop or a test run works without setup.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_RUN_FOLDERS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder). If
    neither is set and the master is local, a private folder is created and
    registered as the checkpoint folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="sparkrec-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def tables_folder(spark: SparkSession, folder: str) -> str:
    """The place under the shared folder for what jobs derive from the tables in ``folder``."""
    name = folder.rstrip("/")
    return f"{shared_dir(spark)}/sparkrec/{name.rpartition('/')[2]}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def run_folder(spark: SparkSession, folder: str) -> str:
    """A place for this session's output from the tables in ``folder``.

    Query jobs that write tables and read them back put their output here, so a rerun never
    touches what another session wrote, and results of two table folders never mix.
    """
    key = id(spark.sparkContext)
    if key not in _RUN_FOLDERS:
        _RUN_FOLDERS[key] = f"run-{uuid.uuid4().hex[:12]}"
    return f"{tables_folder(spark, folder)}/{_RUN_FOLDERS[key]}"


def cut_lineage(df, eager: bool = True):
    """Materialise ``df`` in the shared checkpoint folder and return the reliable copy.

    Used before reusing an expensive intermediate in several jobs (for example the
    train and test sides feeding many model fits). A reliable checkpoint survives the
    loss of the executors that computed it, unlike a cache.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
