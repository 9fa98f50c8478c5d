"""Management spans, whole JSON documents, repaired sales and typed CSV columns, on rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from shoreline.plans import api, landing, reports, staff

LINES = "file_path string, file_bytes long, modified_at timestamp_ntz, line_no int, line string"


def landed(spark, **files):
    return spark.createDataFrame([(f"in/{i}/{name.split('__')[0]}.csv", 1, None, n, line) for i, (name, text) in enumerate(files.items())
                                  for n, line in enumerate(text.split("\n"), 1)], LINES)


def test_spans_of_managers(spark):
    rows = [(1, None, 10, True), (2, 1, 20, True), (3, 1, 30, False), (4, 3, 40, True), (5, 4, None, True), (6, None, 5, True),
            (7, 99, 7, True), (8, 7, 7, True), (9, 10, 1, True), (10, 9, 1, True)]  # an unknown manager and a cycle
    people = spark.createDataFrame([(a, b, c and D(c), d) for a, b, c, d in rows], "employee_id long, manager_id long, salary decimal(10,2), is_active boolean")
    found = {r[0]: tuple(r)[1:] for r in staff.span_cost(people).collect()}
    assert found == {1: (1, 3, D(60), 3), 3: (1, 2, D(40), 2), 4: (1, 1, D(0), 1)}
    assert staff.span_cost(people.where("manager_id is not null")).count() == 0


def test_damaged_documents_stay_whole(spark, tmp_dir):
    bodies = ['[\n{"id": 1, "userId": 2, "title": "a", "updatedAt": "2024-01-02T03:04:05Z"},\n{"id": 3, "updatedAt": "soon"}]', "[]", "", '[{"id": 1}',
              '[{"id": 1}] more', '[{"id": 1}],[]', '{"id": 1}', "[1]", "[null]"]
    rows = [(i, f"http://x/{i}", "posts", 200, body) for i, body in enumerate(bodies)] + [(90, "u", "users", 200, "["), (91, "u", "posts", 500, "[")]
    raw = spark.createDataFrame(rows, "response_id long, request_url string, endpoint string, http_status int, body string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in api.load_post_documents(raw, f"{tmp_dir}/damaged").collect()}
    time = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert found == {(0, 0): (1, 2, "a", time, None), (0, 1): (3, None, None, None, None)} | {
        (i, 0): (None, None, None, None, bodies[i]) for i in range(2, 9)}
    assert {r["request_url"] for r in spark.read.parquet(f"{tmp_dir}/damaged").collect()} == {f"http://x/{i}" for i in range(2, 9)}


def test_days_meet_the_same_weekday_a_year_earlier(spark):
    days = [(dt.date(2023, 1, 1), D("-4.00")), (dt.date(2023, 12, 31), D("8.00")), (dt.date(2024, 12, 29), D("7.99"))]
    found = {r[0]: tuple(r)[1:] for r in reports.year_on_year(spark.createDataFrame(days, "order_day date, day_revenue decimal(18,2)")).collect()}
    assert len(found) == 729
    assert found[dt.date(2023, 12, 31)] == (2023, 4, 52, 1, D(8), D(-4), D("-300.00"))
    assert found[dt.date(2024, 12, 29)] == (2024, 4, 52, 1, D("7.99"), D(8), D("-0.13"))
    assert found[dt.date(2024, 12, 28)] == (2024, 4, 52, 7, D(0), D(0), None)


def test_types_of_landed_columns(spark):
    lines = landed(spark, a="id,price,day,phone,none,ID,\n1,2.5,2024-02-29,007,,1,x\n-3,4,2024-03-01,12,,b,y\nid,too,few",
                   a__more="id,price\n99999999999999999999,1e5", b="only,header")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in landing.column_types(lines).collect()}
    assert found == {
        ("a", "id"): (3, 2, 3, 0, "decimal"), ("a", "price"): (3, 1, 2, 0, "string"), ("a", "day"): (2, 0, 0, 2, "date"),
        ("a", "phone"): (2, 1, 1, 0, "string"), ("a", "none"): (0, 0, 0, 0, "string"), ("a", "ID_6"): (2, 1, 1, 0, "string"),
        ("a", "column_7"): (2, 0, 0, 0, "string"), ("b", "only"): (0, 0, 0, 0, "string"), ("b", "header"): (0, 0, 0, 0, "string")}


def test_customers_are_loaded_by_column_list(spark, tmp_dir):
    lines = landed(spark, customers="customer_id,created_at,customer_name,loyalty_tier,phone\n1,2024-01-31,Ann,Gold,5\n1,2024-01-30,Ann,,\nx,2024-01-31,Bo,,\n"
                   f"2,2024-02-30,Bo,,\n3,2024-01-31,,,\n4,,Bo,,\n5,2024-01-31,Bo,,{'1' * 21}\n6,short")
    found = landing.load_customers_by_columns(lines, "2026-06-29 10:00:00", tmp_dir, "customers_by_columns")
    path, run = "in/0/customers.csv", (dt.date(2026, 6, 29), dt.datetime(2026, 6, 29, 10), "PASS")
    assert sorted(map(tuple, found.collect())) == [(path, 2, 1, "Ann", None, "5", None, dt.date(2024, 1, 31), *run),
                                                   (path, 3, 1, "Ann", None, None, None, dt.date(2024, 1, 30), *run)]
    rejects = {r["line_no"]: r["reason"] for r in spark.read.parquet(f"{tmp_dir}/rejects").collect()}
    assert rejects == {4: "customer_id not an integer", 5: "created_at not a date", 6: "customer_name missing", 7: "created_at not a date", 8: "phone too long"}
    log = spark.read.parquet(f"{tmp_dir}/loads").first()
    assert (log["rows_loaded"], log["rows_rejected"]) == (2, 5)
    assert log["facts"] == {"distinct_customers": "1", "earliest_created_at": "2024-01-30", "latest_created_at": "2024-01-31"}
