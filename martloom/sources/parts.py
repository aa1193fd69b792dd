"""A keyed table in parts, of which a change replaces only those that it touches.

A part holds the rows of one range of keys. Every change writes its parts to a folder of its
own and then a new state: the list of folders that make up each part, with their numbers of
rows and highest surrogate keys. Earlier states stay readable, and a change that broke off
leaves no state, so repeating it gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martloom.sources.files import file_names

STATE = "part long, folder string, rows long, top_key long"


@dataclass(frozen=True)
class PartedTable:
    """``key`` must be an integer column; a part covers ``width`` of its values."""

    spark: SparkSession
    root: str
    schema: StructType
    key: str
    surrogate: str
    width: int

    def part(self) -> Column:
        return F.floor(F.col(self.key) / self.width)

    def states(self) -> list[str]:
        """Names of all finished states, in order."""
        return [name for name in file_names(self.spark, f"{self.root}/states")
                if file_names(self.spark, f"{self.root}/states/{name}", "_SUCCESS")]

    def entries(self, state: str | None) -> list[tuple]:
        """What a state consists of; None stands for the empty table. One entry for each written part."""
        return [tuple(row) for row in self.spark.read.schema(STATE).parquet(f"{self.root}/states/{state}").collect()] if state else []

    def top_key(self, state: str | None) -> int:
        return max((entry[3] for entry in self.entries(state)), default=0)

    def read(self, state: str | None, parts: set[int] | None = None) -> DataFrame:
        """All rows of a state, or those of some parts."""
        return self._rows([folder for part, folder, _, _ in self.entries(state) if parts is None or part in parts])

    def difference(self, before: str | None, after: str | None) -> tuple[DataFrame, DataFrame]:
        """What only the first state is made of, and what only the second is."""
        old, new = ({folder for _, folder, _, _ in self.entries(state)} for state in (before, after))
        return self._rows(sorted(old - new)), self._rows(sorted(new - old))

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def touched_by(self, rows: DataFrame) -> set[int]:
        """The parts that the keys of some rows belong to."""
        return {row[0] for row in rows.select(self.part()).distinct().collect()}

    def change(self, before: str | None, after: str, rows: DataFrame, replaced: set[int] = frozenset()) -> None:
        """Make state ``after`` of the one ``before``: without the ``replaced`` parts, and with ``rows``."""
        folder = f"{self.root}/rows/{after}"
        rows.select(*self.schema.fieldNames(), self.part().alias("part")).hint("rebalance", "part").write.mode(
            "overwrite").partitionBy("part").parquet(folder)
        written = self.spark.read.schema(StructType([*self.schema.fields, StructField("part", LongType())])).parquet(folder)
        new = written.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.max(self.surrogate).alias("top_key"))
        new = new.select("part", F.concat(F.lit(f"{folder}/part="), F.col("part").cast("string")).alias("folder"), "rows", "top_key")
        kept = self.spark.createDataFrame([entry for entry in self.entries(before) if entry[0] not in replaced], STATE)
        kept.unionByName(new).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/states/{after}")
