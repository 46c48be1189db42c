"""CSV storage of cleaned tables, with a strict and a tolerant reader.

Values are quoted RFC-4180 style (a quote inside a value is doubled), white
space is never trimmed, and text may span lines, so quotes, commas, line
breaks and outer spaces survive a round trip.  An empty string comes back as
null.  Multi-line files cannot be split inside a file; parallelism comes from
the many part files a distributed write produces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MISFIT = "_misfit"


def write_csv(df: DataFrame, path: str) -> None:
    """Store ``df`` as CSV with a header at a new ``path`` (an existing path is an error)."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _reader(spark: SparkSession, schema: T.StructType, mode: str):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", mode)
    )


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reload with the declared types; a missing file or a malformed row is an error."""
    return _reader(spark, schema, "FAILFAST").csv(path)


def read_csv_tolerant(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reload text that may span lines; rows with surplus fields are skipped, short rows padded.

    The reader keeps the raw record of every row that does not fit the schema.
    Such a row is over-long if commas outside quotes split it into more fields
    than the schema has, whatever the surplus fields hold.  Spark refuses to
    read raw records alone, so the filter looks at the first column too; counts
    and single columns then skip the same rows as full reads.
    """
    checked = T.StructType(schema.fields + [T.StructField(_MISFIT, T.StringType())])
    df = _reader(spark, checked, "PERMISSIVE").option("columnNameOfCorruptRecord", _MISFIT).csv(path)
    separators = F.regexp_count(F.regexp_replace(_MISFIT, '"[^"]*"', ""), F.lit(","))
    read_with_a_column = F.length(F.concat_ws("", F.col(schema.fieldNames()[0]).cast("string"))) >= 0
    return df.filter(read_with_a_column & (F.col(_MISFIT).isNull() | (separators < len(schema.fields)))).drop(_MISFIT)
