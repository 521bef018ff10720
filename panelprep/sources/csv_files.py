"""CSV settings that give back every text as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelprep.session import write_output

# Outer white space stays and quotes are doubled, as other CSV readers expect.
_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, name: str, source: str) -> str:
    """Write ``df`` as the output of job ``name`` over the input ``source``, replacing an
    earlier one; null is an empty field, empty text ``""``."""
    return write_output(df, name, source, "csv", **_TEXT, nullValue="", emptyValue='""')


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read what ``write_csv`` wrote, telling null from empty text."""
    # With the default null marker, which is empty, Spark reads "" as null too.
    return spark.read.schema(schema).options(**_TEXT, nullValue="\u0000", emptyValue="").csv(path)
