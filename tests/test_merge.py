"""Keyed merge variants and key replacement on small tables built here."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from shelfline.operators.merge import replace_keys, upsert

from table_checks import rows_of_spark

SCHEMA = StructType([StructField("k", LongType()), StructField("a", StringType()),
                     StructField("b", StringType())])


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


TARGET = [(1, "a1", "b1"), (2, "a2", "b2"), (None, "an", "bn")]
SOURCE = [(2, "A2", "B2"), (3, "A3", "B3"), (None, "AN", "BN")]


def test_upsert_updates_chosen_columns_and_inserts(spark):
    got = upsert(frame(spark, TARGET), frame(spark, SOURCE), ["k"], update_cols=["a"])
    assert rows_of_spark(got) == rows_of_spark(frame(spark, [
        (1, "a1", "b1"), (2, "A2", "b2"), (None, "AN", "bn"), (3, "A3", "B3")]))


def test_insert_only_and_update_only(spark):
    ins = upsert(frame(spark, TARGET), frame(spark, SOURCE), ["k"], update=False)
    assert rows_of_spark(ins) == rows_of_spark(frame(spark, TARGET + [(3, "A3", "B3")]))
    upd = upsert(frame(spark, TARGET), frame(spark, SOURCE), ["k"], insert=False)
    assert rows_of_spark(upd) == rows_of_spark(frame(spark, [
        (1, "a1", "b1"), (2, "A2", "B2"), (None, "AN", "BN")]))


def test_tombstones_delete_matches_and_insert_nothing(spark):
    schema = StructType(SCHEMA.fields + [StructField("gone", BooleanType())])
    source = frame(spark, [(2, "A2", "B2", True), (3, "A3", "B3", True), (1, "X", "Y", False)], schema)
    got = upsert(frame(spark, TARGET), source, ["k"], delete_col="gone")
    assert rows_of_spark(got) == rows_of_spark(frame(spark, [(1, "X", "Y"), (None, "an", "bn")]))


def test_replace_keys_swaps_every_row_of_incoming_keys(spark):
    target = frame(spark, [(1, "a", "x"), (1, "b", "x"), (2, "c", "x")])
    source = frame(spark, [(1, "new", "y")])
    got = replace_keys(target, source, ["k"])
    assert rows_of_spark(got) == rows_of_spark(frame(spark, [(1, "new", "y"), (2, "c", "x")]))


def test_replace_keys_matches_null_keys(spark):
    got = replace_keys(frame(spark, TARGET), frame(spark, [(None, "new", "y"), (None, "new", "z")]), ["k"])
    assert rows_of_spark(got) == rows_of_spark(frame(spark, TARGET[:2] + [(None, "new", "y"), (None, "new", "z")]))
