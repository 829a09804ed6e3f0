"""Keyed tables kept as versioned Parquet folders, and the merge operators
the daily loads use on them.

A `KeyedTable` lives in `<root>/<name>/v000001`, `v000002`, ...; every change
writes a complete new version next to the old one and then becomes current.
A job therefore never reads and overwrites the same files, a failed write
leaves the previous version intact, and the written version cuts the lineage
of the plan that produced it (the next step reads plain Parquet).

The merge itself is declarative: the target and the incoming rows are
hash-partitioned on the key and full-outer-joined once, and each output
column is chosen per row (`coalesce` of new and old for updated columns,
old for the rest).  Nothing goes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    """Committed version numbers under `folder` (empty when it does not exist).

    A version counts once its write has committed (its `_SUCCESS` marker is
    there); a folder left by a write that failed half-way is ignored.
    """
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if (st.isDirectory() and name.startswith("v") and name[1:].isdigit()
                and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            out.append(int(name[1:]))
    return sorted(out)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str] | None = None, insert: bool = True,
           update: bool = True, delete_col: str | None = None) -> DataFrame:
    """Upsert `source` into `target` on `keys`, as a DataFrame.

    * matched rows take `update_cols` from the source (all non-key columns
      when None) and keep the target's other columns; with `update=False`
      matched rows are left as they were.
    * source rows without a match are inserted unless `insert=False`.
    * with `delete_col`, a matched source row whose flag is true deletes the
      target row (a tombstone) and an unmatched one is not inserted.

    `source` must hold one row per key; the result keeps the target's column
    order and types.
    """
    cols = target.columns
    keys = list(keys)
    values = [c for c in cols if c not in keys]
    update_cols = values if update_cols is None else list(update_cols)
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols]).withColumn("t_hit", F.lit(True))
    s_cols = [F.col(c).alias(f"s_{c}") for c in cols]
    if delete_col:
        s_cols.append(F.col(delete_col).cast("boolean").alias("s_drop"))
    s = source.select(*s_cols).withColumn("s_hit", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"t_{k}").eqNullSafe(F.col(f"s_{k}"))
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    matched = F.col("t_hit").isNotNull() & F.col("s_hit").isNotNull()
    only_s = F.col("t_hit").isNull()
    keep = F.col("t_hit").isNotNull() | F.lit(insert)
    if delete_col:
        drop = F.coalesce(F.col("s_drop"), F.lit(False))
        keep = keep & ~drop
    j = j.filter(keep)
    out = []
    for c in cols:
        tc, sc = F.col(f"t_{c}"), F.col(f"s_{c}")
        if c in keys:
            e = F.when(only_s, sc).otherwise(tc)
        elif c in update_cols and update:
            e = F.when(matched | only_s, sc).otherwise(tc)
        else:
            e = F.when(only_s, sc).otherwise(tc)
        out.append(e.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def replace_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every target row whose key appears in `source` is replaced by the
    source rows of that key (any number of them); other rows stay.  Null
    keys match null keys, as in `upsert`."""
    incoming = source.select(*[F.col(k).alias(f"s_{k}") for k in keys]).distinct()
    gone = target.join(incoming, [F.col(k).eqNullSafe(F.col(f"s_{k}")) for k in keys], "left_anti")
    return gone.unionByName(source.select(*target.columns))


class KeyedTable:
    """A table under `<root>/<name>` with a declared schema and key."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType,
                 keys: Sequence[str] = ()):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}"
        self.schema = schema
        self.keys = list(keys)

    def version(self) -> int:
        v = list_versions(self.spark, self.folder)
        return v[-1] if v else 0

    def read(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/v{v:06d}")

    def write(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next version and return the table as read back."""
        return self.write_as(df, self.version() + 1)

    def has_version(self, version: int) -> bool:
        return version in list_versions(self.spark, self.folder)

    def write_as(self, df: DataFrame, version: int) -> DataFrame:
        """Write `df` as version `version` (above the current one) and return
        the table as read back.  A folder of that number left by a failed
        write is overwritten; a committed one is an error."""
        if version <= self.version():
            raise ValueError(f"version {version} is not above {self.version()} in {self.folder}")
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        df.select(*cols).write.mode("overwrite").parquet(f"{self.folder}/v{version:06d}")
        return self.read()

    def merge(self, source: DataFrame, update_cols: Sequence[str] | None = None,
              insert: bool = True, update: bool = True, delete_col: str | None = None) -> DataFrame:
        return self.write(upsert(self.read(), source, self.keys, update_cols, insert, update,
                                 delete_col))

    def replace_keys(self, source: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        return self.write(replace_keys(self.read(), source, keys or self.keys))

    def replace_all(self, source: DataFrame) -> DataFrame:
        return self.write(source)

    def append(self, source: DataFrame) -> DataFrame:
        return self.write(self.read().unionByName(source.select(*self.schema.fieldNames())))


class BatchTable:
    """Rows that each belong to one numbered batch of a day, kept in a partition per batch.

    Writing a batch again replaces its own rows and leaves the other batches'
    files alone, so a run that failed halfway can be repeated as it is.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType):
        self.spark, self.folder = spark, f"{root.rstrip('/')}/{name}"
        self.columns = schema.fieldNames()
        self.schema = StructType([*schema.fields, StructField("batch_date", DateType()), StructField("seq", IntegerType())])

    def read(self) -> DataFrame:
        """All batches, with their `batch_date` and `seq`."""
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def others(self, day: dt.date, seq: int) -> DataFrame:
        """The rows of all batches but this one."""
        return self.read().filter((F.col("batch_date") != F.lit(day)) | (F.col("seq") != seq))

    def write(self, rows: DataFrame, day: dt.date, seq: int) -> DataFrame:
        """Write the batch and return its rows as read back."""
        typed = [F.col(c).cast(self.schema[c].dataType).alias(c) for c in self.columns]
        rows.select(*typed).write.mode("overwrite").parquet(f"{self.folder}/batch_date={day.isoformat()}/seq={seq}")
        return self.read().filter((F.col("batch_date") == F.lit(day)) & (F.col("seq") == seq)).select(*self.columns)
