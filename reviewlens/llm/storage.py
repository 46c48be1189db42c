"""Intermediate tables in the cluster's shared folder."""

import uuid

from pyspark.sql import DataFrame

from reviewlens.workspace import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under the shared root and returns the stored table.

    This cuts the lineage in a place that every executor can reach, so a lost
    executor costs a re-read instead of a recomputation.  The stored files
    also tell Spark the table's real size, so that joins broadcast it only
    when it is small.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
