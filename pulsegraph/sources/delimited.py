"""Delimited text dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_dump(spark: SparkSession, path: str, columns: str, separator: str = "\t") -> DataFrame:
    """Rows of text files whose lines hold the declared ``columns`` (as in ``"id long, name string"``).

    Only lines with exactly as many fields are kept; empty fields at the end of a line don't count.
    Text is taken as it stands: quotes and backslashes have no meaning, and an empty field is empty
    text. A number that can't be read is null. Lines are split while they are scanned, so a dump of any size
    is read in parallel.
    """
    schema = T.DataType.fromDDL(columns)
    line = F.regexp_replace("value", f"(?:{_quoted(separator)})+\\z", "")
    fields = spark.read.text(path).select(F.split(line, _quoted(separator), -1).alias("f")).where(F.size("f") == len(schema.fields))
    return fields.select(*[(F.col("f")[i] if f.dataType == T.StringType() else F.col("f")[i].try_cast(f.dataType)).alias(f.name)
                           for i, f in enumerate(schema.fields)])


def _quoted(text: str) -> str:
    return "\\Q" + text + "\\E"
