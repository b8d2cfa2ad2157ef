"""Read tables from the input folder."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from careerrank.sources.schemas import Feed, Table


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored as ``<name>.parquet``, each either a single file or a folder of files."""

    spark: SparkSession
    folder: str
    feed_conditions: tuple[str, ...] = ()

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        if isinstance(table, Feed):
            for condition in self.feed_conditions:
                df = df.where(condition)
        return df

    def where(self, condition: str) -> "Inputs":
        """Return a copy with an additional filter on feed rows. Other tables are not filtered."""
        return replace(self, feed_conditions=(*self.feed_conditions, condition))
