"""The extract file dialect: ``|``-separated, ``'``-quoted text files.

No header, ``'`` as quote and as its own escape (a doubled ``''``), the token
``NULL`` for null, no compression. Leading and trailing spaces are kept, an
empty string is written as ``''`` so it does not come back as null, and
values with line breaks are quoted, so files are read with ``multiLine``.
Known loss: a string that is exactly ``NULL`` reads back as null.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "sep": "|",
    "quote": "'",
    "escape": "'",
    "nullValue": "NULL",
    "emptyValue": "''",
    "header": "false",
    "compression": "none",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}
READ_OPTIONS = {
    "sep": "|",
    "quote": "'",
    "escape": "'",
    "nullValue": "NULL",
    "emptyValue": "",
    "header": "false",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "mode": "FAILFAST",
}


def write_extract(df: DataFrame, path: str, schema: StructType) -> None:
    """Write ``df``'s declared columns as extract files, replacing earlier ones."""
    df.select(*[f.name for f in schema.fields]).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read extract files with the declared types; an unreadable line fails the read."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def extract_full(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Unload a whole table to ``path`` and return the rows read back from the files."""
    write_extract(df, path, schema)
    return read_extract(df.sparkSession, path, schema)


def extract_delta(df: DataFrame, path: str, schema: StructType, column: str, as_of: dt.date,
                  days: int = 2) -> DataFrame:
    """Unload rows with ``column`` strictly after ``as_of - days`` (NULL is out)."""
    recent = df.filter(F.col(column) > F.date_sub(F.lit(as_of), days))
    return extract_full(recent, path, schema)


def stage_load(spark: SparkSession, path: str, schema: StructType, stage_path: str) -> DataFrame:
    """Replace a stage table with the typed content of an entity's extract files.

    The read fails fast, so one unreadable line fails the whole stage load.
    Every load writes a new version, and the last complete one stays readable until then.
    """
    typed = read_extract(spark, path, schema)
    version = f"{stage_path}/version={int(time.time() * 1e6)}"
    typed.write.parquet(version)
    return spark.read.schema(schema).parquet(version)


def read_stage(spark: SparkSession, schema: StructType, stage_path: str) -> DataFrame:
    """The newest complete version of a stage table; versions of failed loads do not count."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{stage_path}/version=*/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    versions = sorted(str(status.getPath().getParent()) for status in done or [])
    return spark.read.schema(schema).parquet(versions[-1]) if versions else spark.createDataFrame([], schema)
