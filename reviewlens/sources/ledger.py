"""A log of finished steps, for jobs that write several tables and may stop at any point.

A step writes to a folder of its own and is entered in the log once it is
complete.  A job that starts again finds its finished steps there and goes on
with the next one; what an unfinished step left behind is never read.
"""

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_ENTRY = "run string, step string, path string, finished_ns long"


class Ledger:
    """The steps finished under ``folder``; a ``run`` names one attempt to reach one state from another."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def entries(self) -> DataFrame:
        try:
            return self._spark.read.schema(_ENTRY).parquet(f"{self._folder}/_log")
        except AnalysisException:
            return self._spark.createDataFrame([], _ENTRY)

    def finished(self, run: str, step: str) -> str | None:
        """Where a step's output lies; of a step done twice, the first one counts."""
        done = self.entries().filter((F.col("run") == run) & (F.col("step") == step))
        first = done.orderBy("finished_ns", "path").first()
        return first["path"] if first else None

    def latest(self, step: str) -> Row | None:
        """The newest entry of a step, of any run."""
        return self.entries().filter(F.col("step") == step).orderBy(F.desc("finished_ns"), F.desc("path")).first()

    def outputs(self, step: str, closing: str) -> list[str]:
        """Where the output of ``step`` lies in each run that also finished its ``closing`` step."""
        entries = self.entries()
        closed = entries.filter(F.col("step") == closing).select("run").distinct()
        own = entries.filter(F.col("step") == step).join(closed, "run", "left_semi")
        first = own.groupBy("run").agg(F.min(F.struct("finished_ns", "path"))["path"].alias("path"))
        return [r["path"] for r in first.orderBy("path").collect()]

    def do(self, run: str, step: str, write: Callable[[str], None]) -> str:
        """Has ``write`` fill a fresh folder and enters the step, unless it is finished; returns where its output lies."""
        done = self.finished(run, step)
        if done is not None:
            return done
        path = f"{self._folder}/{run}/{step}-{uuid.uuid4().hex[:12]}"
        write(path)
        row = self._spark.createDataFrame([(run, step, path, time.time_ns())], _ENTRY)
        row.coalesce(1).write.mode("append").parquet(f"{self._folder}/_log")
        return self.finished(run, step)
