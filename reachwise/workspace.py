"""Where jobs keep the files they write.

Every job writes under the shared folder named by ``spark.checkpoint.dir``,
which a cluster points at shared storage.  When the setting is missing and
Spark runs in local mode (tests, a laptop), a fresh temporary folder is used
instead; on a cluster a missing setting is an error, because a machine-local
folder would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_APP_FOLDER = "reachwise"


def shared_root(spark: SparkSession) -> str:
    """The shared folder this session may write job outputs to."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="reachwise-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run has used, for one job's outputs."""
    return f"{shared_root(spark)}/{_APP_FOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def fixed_folder(spark: SparkSession, name: str) -> str:
    """A stable folder path, for outputs that later runs must find again."""
    return f"{shared_root(spark)}/{_APP_FOLDER}/{name}"


def _file_system(spark: SparkSession, folder: str):
    uri = spark._jvm.java.net.URI
    path = spark._jvm.org.apache.hadoop.fs.Path(uri(folder) if "%" in folder else folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether the write to ``folder`` was committed: Spark then leaves a ``_SUCCESS`` file."""
    files, marker = _file_system(spark, folder)
    return files.exists(marker)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Leaves the mark of a committed write, for folders that several writes fill."""
    files, marker = _file_system(spark, folder)
    files.create(marker).close()


def checkpointed(df, name: str = "stage"):
    """``df`` written as Parquet under the shared folder and read back, its lineage cut there.

    A written copy on shared storage (never a local checkpoint): if an
    executor is lost later, the rows are read back instead of recomputed.
    Parquet rather than an RDD checkpoint because the plan runs once (an RDD
    checkpoint recomputes its last stage to write it), the copy is columnar
    and compressed, and later readers get column pruning, filter pushdown and
    measured sizes for adaptive broadcasts.
    """
    spark = df.sparkSession
    path = new_folder(spark, f"checkpoint/{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def side_by_side(*jobs: Callable) -> list:
    """What each job returns, in order; the jobs run at the same time.

    For jobs of many short steps, such as model fits, which leave cores idle
    between their steps.  The first error is raised once all have ended.
    """
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inherit(job)) for job in jobs]
    return [job.result() for job in running]
