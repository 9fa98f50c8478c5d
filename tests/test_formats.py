"""Format readers: declared schemas, corrupt-record capture, Avro reader schemas, source tags."""

import json

from shoreline.plans.formats import equal_copies, format_size_report


def test_every_format_round_trips(spark, small):
    rows = format_size_report(spark, small).collect()
    assert len(rows) == 7 and all(r["rows_match"] for r in rows)


def test_copies_are_compared_in_one_shuffle(spark):
    rows = [(1, "a"), (1, "a"), (2, None)]
    tables = [spark.createDataFrame(r, "id long, name string") for r in (rows, rows[::-1], rows[1:], [*rows, (2, None)], [*rows[:2], (2, "")])]
    assert equal_copies(tables[0], tables[1:]) == [True, False, False, False]
