"""Headed CSV files that keep every value.

Nulls are written as nothing and empty texts as ``""``; quotes are doubled.  Surrounding
white space, line breaks, microseconds and all digits of a number survive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
#: Files with line breaks in their values are read whole by one task each.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files at ``path``, replacing the previous version.

    A single column is refused: its nulls would be blank lines, which readers skip.
    """
    if len(df.columns) < 2:
        raise ValueError("CSV files need two columns or more to keep nulls")
    df.write.mode("overwrite").options(**FORMAT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with declared types; a value of another type is an error."""
    # a word that no file holds stands for "" while reading, where the reader would give null
    empty = uuid.uuid4().hex
    options = FORMAT | {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False, "emptyValue": empty}
    raw = spark.read.schema(schema).options(**options).csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return raw.withColumns({c: F.when(F.col(c) == empty, "").otherwise(F.col(c)) for c in texts}) if texts else raw
