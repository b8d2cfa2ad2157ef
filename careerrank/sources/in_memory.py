"""Helpers for creating small or empty DataFrames in memory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careerrank.sources.schemas import Table


def create_small_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from one non-empty list per column. Using Arrow keeps Python workers out of the plan."""
    return spark.createDataFrame(pa.table(columns))


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    schema = StructType.fromDDL(table.schema)
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)
