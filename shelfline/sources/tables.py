"""Typed scans of the raw retail tables.

`Tables(spark, folder)` reads `<folder>/<name>.parquet` and conforms it to
the declared schema in `shelfline.schemas`: columns are selected by name
and cast, so only the needed columns reach the Parquet reader and the
types seen downstream never depend on the file.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.schemas import TABLES


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns of `schema` from `df`, cast to their types.

    Raises if a declared column is missing; extra columns are dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table in Parquet and conform it to its declared schema."""
    return conform(spark.read.parquet(path), TABLES[name])


class Tables:
    """Lazy, typed access to the raw tables stored as `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def records(self, table: str, kind: str) -> DataFrame:
        """The rows of one record type of a table that holds several."""
        return self.table(table).filter(F.col("registro") == kind)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(TABLES)
