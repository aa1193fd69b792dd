"""Layered table store on any Hadoop-compatible path.

Plain Parquet has no row-level update, so every load computes the next
snapshot of a table and writes it to a new folder; the previous snapshot is
never overwritten while it is being read. Reading a snapshot back cuts the
lineage, so a daily chain of loads never grows one giant plan, and a lost
executor only recomputes the current day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martloom import schemas


class MartStore:
    """Snapshots of the stage, temp, reject and target layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str, version: str = "current") -> str:
        return f"{self.root}/{layer}/{table}/{version}"

    def write(self, df: DataFrame, layer: str, table: str, version: str) -> DataFrame:
        """Write ``df`` as a snapshot version of a table and return it read back."""
        target = self.path(layer, table, version)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def exists(self, layer: str, table: str, version: str) -> bool:
        """Whether a completed snapshot (with its ``_SUCCESS`` marker) is present."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        marker = jvm.org.apache.hadoop.fs.Path(self.path(layer, table, version) + "/_SUCCESS")
        return marker.getFileSystem(conf).exists(marker)

    def versions(self, layer: str, table: str) -> list[str]:
        """Names of the completed snapshots, in order."""
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(layer, table, "*") + "/_SUCCESS")
        found = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
        return sorted(status.getPath().getParent().getName() for status in found or [])

    def read(self, layer: str, table: str, version: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, table, version))

    def empty(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)


def create_layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create every layer's empty typed table under ``root``.

    Returns one row per table: layer, table name, column count and the
    declared columns, read back from the written (empty) tables.
    """
    store = MartStore(spark, root)
    rows = []
    for layer, tables in schemas.LAYERS.items():
        for name, schema in tables.items():
            written = store.write(store.empty(schema), layer, name, "current")
            rows.append(
                (layer, name, len(written.schema.fields), ",".join(f.name for f in written.schema.fields))
            )
    return spark.createDataFrame(
        rows, "layer string, table_name string, column_count int, column_names string"
    )
