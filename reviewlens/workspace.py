"""Where jobs keep what they write: cleaned tables, models, side tables, stream state.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so that any executor and any later job can reach it
and lineage can be cut there.  Only a session that names no folder (a local
test session) gets a fresh scratch folder of its own.

Outputs are never overwritten in place.  Each run of a job writes into a
fresh run folder and then publishes it by appending one row to the output's
``_published`` log; the newest published run is the current copy.  A run that
stops before publishing leaves an unreferenced folder and changes nothing.
"""

import hashlib
import os
import re
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session, made and registered if the session names none."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            _LOCAL_ROOTS[key] = current.rstrip("/")
        else:
            base = tempfile.mkdtemp(prefix="reviewlens-")
            spark.sparkContext.setCheckpointDir(base)
            _LOCAL_ROOTS[key] = base
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``checkpoint()`` and iterative MLlib fits have somewhere to cut lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one job's outputs over the tables in ``data_dir``.

    Jobs over different inputs never share outputs: the folder name carries a
    digest of the input location.
    """
    location = data_dir if re.match("[A-Za-z][A-Za-z0-9+.-]*:", data_dir) else os.path.abspath(data_dir)
    tag = hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_root(spark), "reviewlens", tag, *parts])


def new_run_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A fresh, never used folder for one run of an output."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return job_dir(spark, data_dir, *parts, f"run-{stamp}-{uuid.uuid4().hex[:12]}")


def publish(spark: SparkSession, data_dir: str, *parts: str, run_path: str) -> str:
    """Makes ``run_path`` the current copy of the output named by ``parts``."""
    log = job_dir(spark, data_dir, *parts, "_published")
    row = [(run_path, time.time_ns())]
    spark.createDataFrame(row, "path string, published_ns long").coalesce(1).write.mode("append").parquet(log)
    return run_path


def current(spark: SparkSession, data_dir: str, *parts: str) -> str | None:
    """The current (newest published) copy of an output, or ``None`` if none was published."""
    log = job_dir(spark, data_dir, *parts, "_published")
    try:
        row = spark.read.parquet(log).orderBy(F.desc("published_ns"), F.desc("path")).first()
    except AnalysisException:
        return None
    return row["path"] if row else None


def store_table(df, data_dir: str, *parts: str):
    """Writes ``df`` as a new run of output ``parts``, publishes it and returns the stored table."""
    spark = df.sparkSession
    path = new_run_dir(spark, data_dir, *parts)
    df.write.parquet(path)
    publish(spark, data_dir, *parts, run_path=path)
    return spark.read.parquet(path)
