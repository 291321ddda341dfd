"""Reading and writing headed CSV: tokens, inference, checked errors and round trips."""

import datetime
import os

import pytest

from orderlens.sources import csv_io


def write_text(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_scan_csv_infers_types_after_tokens(spark, scratch):
    path = write_text(scratch, "orders.csv",
                      "order_id,amount,order_date,status,flag\n"
                      "1,12.5,2024-01-05,done,true\n"
                      "2.0,NA,2024-1-6,N/A,false\n"
                      "3,,2024-02-01,pending,\n")
    df = csv_io.scan_csv(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("order_id", "bigint"), ("amount", "double"), ("order_date", "date"), ("status", "string"), ("flag", "boolean")]
    rows = [tuple(r) for r in df.orderBy("order_id").collect()]
    assert rows == [(1, 12.5, datetime.date(2024, 1, 5), "done", True),
                    (2, None, datetime.date(2024, 1, 6), None, False),
                    (3, None, datetime.date(2024, 2, 1), "pending", None)]


def test_scan_csv_checked_errors(spark, scratch):
    with pytest.raises(csv_io.CsvFileMissing, match="nowhere.csv"):
        csv_io.scan_csv_checked(spark, os.path.join(scratch, "nowhere.csv"))
    empty = write_text(scratch, "empty.csv", "")
    with pytest.raises(csv_io.CsvFileEmpty, match="empty.csv"):
        csv_io.scan_csv_checked(spark, empty)
    header_only = write_text(scratch, "header.csv", "a,b\n")
    assert csv_io.scan_csv_checked(spark, header_only).count() == 0


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    df = spark.createDataFrame(
        [(1, "  spaced  ", 'quote " and, comma'), (2, "", None), (3, "ünïcode", "line\nbreak")],
        "id bigint, a string, b string",
    )
    target = os.path.join(scratch, "report")
    csv_io.write_csv(df, target)
    csv_io.write_csv(df.where("id < 3"), target)
    back = csv_io.read_csv(spark, target, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.where("id < 3").collect()))


def test_a_large_table_is_written_to_many_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 100)
    df = spark.range(1000).selectExpr("id", "concat('line\\n', id) text").coalesce(1)
    target = os.path.join(scratch, "rows")
    csv_io.write_csv_folder(df, target)
    back = csv_io.scan_csv_checked(spark, target, df.schema, multi_line=True)
    assert len(back.inputFiles()) == 10
    assert sorted(map(tuple, back.collect())) == [(i, f"line\n{i}") for i in range(1000)]
