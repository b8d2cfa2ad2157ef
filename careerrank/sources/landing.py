"""The landing zone for feed extracts, with one folder per feed, partitioned by season."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from careerrank.sources import files, scratch
from careerrank.sources.in_memory import create_empty_df
from careerrank.sources.schemas import Feed


@dataclass(frozen=True)
class Landing:
    """Reads and writes extracts under ``<root>/<feed>/season=<season>``."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Landing":
        """Create an empty landing zone on shared storage that is deleted when the application exits."""
        return cls(spark, scratch.new_scratch_path(spark, "landing"))

    def path(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}"

    def land(self, feed: Feed, df: DataFrame) -> None:
        """Append feed rows. Landing the same rows twice creates duplicates, which ingestion removes.

        There is no shuffle: each task writes one file per season in its partition.
        """
        df.write.mode("append").partitionBy("season").parquet(self.path(feed))

    def read(self, feed: Feed) -> DataFrame:
        """Read all extracts of a feed in one scan, taking ``season`` from the partition path.

        Filters on ``season`` use partition pruning. Empty or missing extracts contribute no rows.
        """
        if not files.exists(self.spark, self.path(feed)):
            return create_empty_df(self.spark, feed)
        return self.spark.read.schema(feed.schema).parquet(self.path(feed))
