"""Answers of web services, made up for the test."""

import datetime as dt
import json

from shoreline.plans import web

T = dt.datetime(2024, 1, 1)
SCHEMA = "response_id long, endpoint string, request_url string, fetched_at timestamp_ntz, http_status int, body string"


def responses(spark, endpoint, *rows):
    return spark.createDataFrame([(i, endpoint, url, T + dt.timedelta(seconds=i), status, body) for i, (url, status, body) in enumerate(rows)], SCHEMA)


def page(follows, *ids):
    return json.dumps({"results": [{"id": i, "createdAt": "2024-01-01T00:00:00Z"} for i in ids], "next": follows})


def test_feeds_are_followed_to_their_end(spark):
    rows = [("u?feed=a", 503, "busy"), ("u?feed=a", 200, page("u?cursor=0", 0))]
    rows += [(f"u?cursor={i}", 200, page(f"u?cursor={i + 1}" if i < 20 else "u?cursor=3", i, i + 1)) for i in range(21)]  # leads back
    rows += [("u?feed=b", 200, page("u?cursor=gone", 1)), ("u?cursor=gone", 404, ""), ("u?feed=c", 200, page("u?cursor=cut")), ("u?cursor=cut", 200, page(None, 7)[:20]),
             ("u?feed=d", 200, page("u?cursor=nowhere", 8)), ("u?cursor=stray", 200, page(None, 99))]
    found = sorted(((r["feed_url"][-1], r["page_index"], r["outcome"], r["review_id"]) for r in web.follow_reviews(responses(spark, "reviews", *rows)).collect()), key=str)
    assert found == sorted([("a", 0, "ok", 0)] + [("a", i + 1, "ok", i + 1) for i in range(21)] + [
        ("b", 0, "ok", 1), ("b", 1, "failed with 404", None), ("c", 1, "unreadable", None), ("d", 0, "ok", 8), ("d", 1, "never answered", None)], key=str)


def test_latest_tracking_of_known_orders(spark):
    scans = [json.dumps([{"state": s, "at": "2024-01-02T03:04:05Z"} for s in states]) for states in (["new"], ["new", "sent"])]
    rows = [("t/1", 200, scans[0]), ("t/1", 200, scans[1]), ("t/1", 500, ""), ("t/2", 404, ""), ("t/3", 200, scans[0])]
    found = web.track_orders(responses(spark, "tracking", *rows), spark.createDataFrame([(1,), (2,)], "order_id long")).collect()
    assert sorted((r["order_id"], r["scan_index"], r["state"], r["scanned_at"]) for r in found) == [
        (1, 0, "new", dt.datetime(2024, 1, 2, 3, 4, 5)), (1, 1, "sent", dt.datetime(2024, 1, 2, 3, 4, 5))]


def test_partner_files_match_columns_by_name(spark, tmp_dir):
    text = '\ufeffcustomer_name,extra,customer_id\r\n"Ann\nLee",x,1\r\n\r\nBo,2\r\n"Cy \\"C\\", Di",,3'
    found = web.copy_partner_customers(responses(spark, "files", ("f/1", 200, text), ("f/2", 404, "")), f"{tmp_dir}/out").collect()
    assert sorted((r["customer_id"], r["customer_name"], r["email"]) for r in found) == [("1", "Ann\nLee", None), ("3", 'Cy "C", Di', None)]
