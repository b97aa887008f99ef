"""Scans, appends and defaults."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hostelry.schema import SCHEMAS
from hostelry.sources.tables import SchemaMismatch
from hostelry.sources import append_rows, apply_defaults, read_table, table_path


def test_defaults_fill_only_omitted_columns(spark):
    omitted = spark.createDataFrame([(1001, 1)], "suite_number int, suite_type_id long")
    explicit = spark.createDataFrame([(1002, 1, None)], "suite_number int, suite_type_id long, suite_status smallint")
    assert apply_defaults(omitted, "suite").first().suite_status == 1
    assert apply_defaults(explicit, "suite").first().suite_status is None
    stays = spark.createDataFrame([(1, "P", 1001)], "id long, client_passport string, suite_number int")
    assert apply_defaults(stays, "reservation").first().sum == Decimal("0.0000")
    guests = spark.createDataFrame([("P",)], "passport_number string")
    stamped = apply_defaults(guests, "client", dt.datetime(2030, 1, 1, 8, 30)).first()
    assert stamped.registration_date == dt.datetime(2030, 1, 1, 8, 30)


def test_append_matches_columns_by_name_and_casts(spark):
    root = tempfile.mkdtemp(prefix="hostelry-append-")
    path = table_path(root, "suite")
    rows = spark.createDataFrame([(1, 1001), (2, 1002)], "suite_status int, suite_number long").withColumn(
        "suite_type_id", F.lit(3)
    )
    append_rows(rows, path, "suite")
    append_rows(rows.where("suite_number = 1001"), path, "suite")
    back = read_table(spark, root, "suite")
    assert back.schema == SCHEMAS["suite"]
    assert sorted(tuple(r) for r in back.collect()) == [(1001, 3, 1), (1001, 3, 1), (1002, 3, 2)]


def test_one_file_with_other_columns_fails_the_read(spark, tmp_path):
    good = spark.createDataFrame([], SCHEMAS["suite"])
    folder = table_path(str(tmp_path), "suite")
    good.repartition(1).write.parquet(folder)
    good.withColumnRenamed("suite_status", "status").repartition(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "suite")
