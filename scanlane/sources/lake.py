"""Where jobs keep their outputs, checkpoints and published versions.

Jobs write under a *lake root*: the session setting ``scanlane.lake.root``
if given, else the shared folder named by ``spark.checkpoint.dir``.  Every
executor must be able to read it, so on a cluster it has to be a shared file
system or object store.  Only a local-mode session with neither setting
(tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_SETTING = "scanlane.lake.root"
_LAKE_SUBDIR = "scanlane"


def _local_fallback(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints and published outputs"
        )
    root = tempfile.mkdtemp(prefix="scanlane-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(LAKE_ROOT_SETTING, root)
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder under which job outputs live."""
    root = spark.conf.get(LAKE_ROOT_SETTING, "") or spark.conf.get("spark.checkpoint.dir", "")
    if not root:
        root = _local_fallback(spark)
    return root.rstrip("/")


def lake_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_root(spark), _LAKE_SUBDIR, *parts])


def materialize(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write an intermediate once to the shared folder and continue from the files.

    Cuts the lineage like ``checkpoint()`` but runs a single job: a reliable
    checkpoint of an unpersisted plan computes it twice (once to count, once
    to write).  The rows survive lost executors, and every later branch reads
    them instead of recomputing the plan.  Each call takes a new folder under
    ``<lake>/scanlane/work``.  With ``partition_by``, later filters on these columns read only the files they need.
    """
    spark = df.sparkSession
    location = lake_path(spark, "work", uuid.uuid4().hex)
    df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(location)
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def at_once(*steps: Callable[[], object]) -> list:
    """Run steps that don't depend on each other side by side, so small ones don't leave the cluster idle; their results in order."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files and folders in ``folder``, sorted; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return sorted(name for name in found if name[0] not in "._")
