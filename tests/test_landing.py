"""CSV line parsing of landed files, and the permissive customer parse."""

import datetime as dt

from pyspark.sql import functions as F

from shoreline.plans import landing
from shoreline.plans.landing import bulk_load, loaded_csv_lines, quarantine_customers
from shoreline.sources import landing as L

T = dt.datetime(2024, 1, 1)


def _lines(spark, path, lines):
    # Made-up landed lines for the test.
    return spark.createDataFrame([(path, 100, T, i + 1, s) for i, s in enumerate(lines)],
                                 "file_path string, file_bytes long, modified_at timestamp_ntz, line_no int, line string")


def test_fields_quotes_escapes_bom_cr(spark):
    df = spark.createDataFrame([
        ('a,b,,d',), ('"x, y",z',), ('p\\,q,r',), ('"say \\"hi\\"",2',), ('﻿id,name\r',), ('',), (',',)], "line string")
    out = df.select(F.transform(L.split_fields(L.clean_line(F.col("line"))), L.field_value).alias("f")).collect()
    assert [r["f"] for r in out] == [
        ["a", "b", None, "d"], ["x, y", "z"], ["p,q", "r"], ['say "hi"', "2"], ["id", "name"], [None], [None, None]]


def test_long_field_does_not_overflow(spark):
    long_text = "x" * 200000
    df = spark.createDataFrame([(f'1,"{long_text}",3',)], "line string")
    assert df.select(F.size(L.split_fields(F.col("line")))).first()[0] == 3


def test_loaded_lines_skip_wrong_counts_and_blank(spark):
    lines = _lines(spark, "in/customers.csv", ["a,b", "1,2", "", "1,2,3", "a,b", "4,\"5,6\""])
    rows = {r["line_no"]: r["record"] for r in loaded_csv_lines(lines).collect()}
    assert rows == {2: {"a": "1", "b": "2"}, 5: {"a": "a", "b": "b"}, 6: {"a": "4", "b": "5,6"}}


def test_quarantine_good_plus_bad_is_all_data_lines(spark):
    lines = _lines(spark, "x/customers.csv", [
        "customer_id,customer_name,email,phone,address,created_at",
        "1,Ana,a@x.test,,addr,2022-01-02", "2,Bo,b@x.test,,addr,31/02/2022", "zz,Cy,c@x.test,,addr,",
        "4,Di,d@x.test,,addr", "", "5,Ed,,,,"])
    q = quarantine_customers(lines).collect()
    assert len(q) == 5
    good = {r["line_no"]: r["customer_id"] for r in q if r["corrupt_record"] is None}
    assert good == {2: 1, 7: 5}


def test_bulk_load_counts_rejects_and_enforces_ceiling(spark, tmp_dir):
    lines = _lines(spark, "l/products.csv", [
        "product_id,product_name,category,price,stock", "1,A,C,1.50,3", "2,B,C,free,3", "3,C,C,-3,2",
        "4,D,C,1.234,1", "5,E\\,F,C,2,7", "6,G,C,2"])
    good = bulk_load(lines, 10, f"{tmp_dir}/rej", f"{tmp_dir}/tab").collect()
    assert sorted(r["product_id"] for r in good) == [1, 3, 5]
    assert [r["product_name"] for r in good if r["product_id"] == 5] == ["E,F"]
    assert spark.read.parquet(f"{tmp_dir}/rej").count() == 3
    try:
        bulk_load(lines, 2, f"{tmp_dir}/rej2", f"{tmp_dir}/tab2")
        raise AssertionError("expected the error ceiling to fail the load")
    except RuntimeError:
        pass


def test_appends_do_not_grow_with_the_files(spark, tmp_dir, monkeypatch):
    plain, tiered = "customer_id,customer_name,email,phone,address,created_at", "customer_id,customer_name,email,phone,address,created_at,loyalty_tier"
    files = [_lines(spark, f"{i}/customers.csv", [tiered, f"{i},Ana,,,,,Gold"] if i % 2 else [plain, f"{i},Bo,,,,"]) for i in range(6)]
    lines = files[0]
    for f in files[1:]:
        lines = lines.union(f)
    lines.write.parquet(f"{tmp_dir}/landing_lines.parquet")
    writes, append = [], landing.append_rows
    monkeypatch.setattr(landing, "append_rows", lambda *a, **k: (writes.append(1), append(*a, **k)))
    found = landing.append_with_schema_evolution(spark, tmp_dir).collect()
    assert {r["customer_id"]: r["loyalty_tier"] for r in found} == {i: "Gold" if i % 2 else None for i in range(6)}
    assert len(found) == 6 and len(writes) == 2
