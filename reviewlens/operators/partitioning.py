"""Partitioning helpers: a fixed arrangement for model inputs, and storing reused tables once."""

from pyspark.sql import DataFrame

from reviewlens.workspace import ensure_checkpoint_dir


def arranged(df: DataFrame, partitions: int) -> DataFrame:
    """The rows of ``df`` in ``partitions`` partitions and an order that depend on nothing but the rows.

    Tree models draw their samples partition by partition; arranged input gives
    the same model however the table was stored or read.
    """
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Stores ``df`` once in the shared checkpoint folder and returns the stored copy.

    Used where a table built from a full aggregation of reviews feeds both a
    table-wide aggregate and the row-level result: without it the review
    aggregation would run twice, and a lost executor would recompute it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
