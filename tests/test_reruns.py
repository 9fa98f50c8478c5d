"""Loads that run again, odd amounts, exact timestamps and waiting times, on rows made up for the tests."""

import datetime as dt
from shoreline.sources.http import retry_after

SALES = ("sales_id bigint, customer_id bigint, product_name string, sales_amount string, sales_date string, "
         "loaded_at timestamp_ntz, source_file string")
NOW = dt.datetime(2024, 1, 2)


def sales(spark, *rows):
    return spark.createDataFrame([(i, 5, name, amount, "2024-01-01", NOW, "a.csv") for i, name, amount in rows], SALES)


def test_retry_after_may_be_seconds_or_a_date():
    assert retry_after("3") == 3 and retry_after(None) is None and retry_after("soon") is None
    assert retry_after("Wed, 21 Oct 2015 07:28:00 GMT") == 0


def test_a_second_folder_load_appends(spark, small, tmp_dir):
    from shoreline.plans import landing
    rows = landing.load_folder_to_tables(spark, small, f"{tmp_dir}/tables")
    name = rows.first()["table_name"]
    n = rows.where(rows["table_name"] == name).count()
    landing.load_folder_to_tables(spark, small, f"{tmp_dir}/tables")
    assert spark.read.option("mergeSchema", True).parquet(f"{tmp_dir}/tables/{name}").count() == 2 * n > 0


def test_bulk_loads_are_logged_also_when_they_fail(spark, small, tmp_dir):
    from shoreline.plans import landing
    good = landing.bulk_load_with_rejects(spark, small, 5000, tmp_dir).count()
    assert landing.bulk_load_with_rejects(spark, small, 0, tmp_dir).count() == 0
    log = [(r["rows_loaded"], r["rows_rejected"]) for r in spark.read.parquet(f"{tmp_dir}/loads").orderBy("finished_at").collect()]
    rejected = log[0][1]
    assert rejected > 0 and log == [(good, rejected), (0, rejected)]
