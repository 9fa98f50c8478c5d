"""Job behaviour on small rows built in the tests."""

import datetime as dt

from pyspark.sql import functions as F

from shoreline.plans import landing, warehouse
from shoreline.plans.api import read_pages

T = dt.datetime(2024, 11, 4)


def test_dimension_day_applied_twice_changes_nothing(spark):
    # Made-up staged customer rows for the test.
    day1 = spark.createDataFrame([(1, "Ana", "a@x.test", "PT"), (2, "Bo", None, "")],
                                 "customer_id long, customer_name string, email string, country string")
    day2 = spark.createDataFrame([(1, "Ana", "a@x.test", "ES")],
                                 "customer_id long, customer_name string, email string, country string")
    d1, d2 = dt.date(2024, 12, 1), dt.date(2024, 12, 2)
    once = warehouse.sync_day(warehouse.sync_day(None, day1, d1), day2, d2)
    twice = warehouse.sync_day(once, day2, d2)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    rows = {r["customer_id"]: r for r in once.collect()}
    assert (rows[1]["country"], rows[1]["updated_on"], rows[1]["is_active"]) == ("ES", d2, True)
    assert (rows[2]["is_active"], rows[2]["created_on"], rows[2]["updated_on"]) == (False, d1, d2)


def test_paged_reader_replays_retries_and_stops_at_empty_page(spark):
    # Made-up landed API responses for the test.
    u = "https://api.test/v1/posts?feed=f1&page="
    rows = [
        (1, "posts", "f1", 1, u + "1", T, 429, '{"error":"slow down"}'),
        (2, "posts", "f1", 1, u + "1", T + dt.timedelta(seconds=5), 200, '[{"id":1},{"id":2}]'),
        (3, "posts", "f1", 2, u + "2", T, 200, '[{"id":3},{"id":'),
        (4, "posts", "f1", 3, u + "3", T, 200, "[]"),
        (5, "posts", "f1", 4, u + "4", T, 200, '[{"id":9}]'),
        (6, "posts", "f2", 1, "https://api.test/v1/posts?feed=f2&page=1", T, 404, ""),
        (7, "posts", "f2", 2, "https://api.test/v1/posts?feed=f2&page=2", T, 200, '[{"id":5}]'),
    ]
    raw = spark.createDataFrame(rows, "response_id long, endpoint string, feed string, page_no int, request_url string, "
                                      "fetched_at timestamp_ntz, http_status int, body string")
    read, bad = read_pages(raw)
    got = sorted((r["feed"], r["page_no"], r["body"] is None) for r in read.collect())
    # f1 reads pages 1-3 (page 4 lies past the empty page); f2 goes on after its failed first page.
    assert got == [("f1", 1, False), ("f1", 2, False), ("f1", 3, False), ("f2", 1, True), ("f2", 2, False)]
    assert [r["page_no"] for r in bad.collect()] == [2]
    recs = read.select("page_no", F.posexplode("elems")).collect()
    assert sorted((r["page_no"], r["pos"]) for r in recs) == [(1, 0), (1, 1), (2, 0)]


def _landed(spark, lines):
    # Made-up landed customer file for the test.
    return spark.createDataFrame(
        [("in/customers.csv", 10, T, i + 1, s) for i, s in enumerate(lines)],
        "file_path string, file_bytes long, modified_at timestamp_ntz, line_no int, line string")


def test_guarded_insert_is_all_or_nothing(spark, tmp_dir, monkeypatch):
    header = "customer_id,customer_name,email,phone,address,created_at"
    existing = spark.createDataFrame([(7, "Old@X.test ")], "customer_id long, email string")

    def run(lines, target):
        monkeypatch.setattr(landing, "_lines", lambda s, d: _landed(spark, lines))
        monkeypatch.setattr(landing, "read_table", lambda s, d, name: existing)
        return {(r["line_no"], r["rule"]) for r in landing.guarded_customer_insert(spark, "unused", target).collect()}

    clean = run([header, "1,Ana,a@x.test,,,", "2,Bo,b@x.test,,,"], f"{tmp_dir}/ok")
    assert clean == set() and spark.read.parquet(f"{tmp_dir}/ok").count() == 2
    dirty = run([header, "1,Ana,a@x.test,,,", "1,Bo,b@x.test,,,", "7,Cy,old@x.test,,,", "3,Di,,,,", "4,Ed,nope,,,"],
                f"{tmp_dir}/bad")
    assert dirty == {(2, "duplicate_id"), (3, "duplicate_id"), (4, "existing_id"), (4, "duplicate_email"),
                     (5, "missing_email"), (6, "bad_email")}
    import os
    assert not os.path.exists(f"{tmp_dir}/bad")
