"""The delivered-CSV reader on hand-written files (all rows made up for the test)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlens.schema import EXTRACT_FIELDS
from orderlens.sources.extract_csv import numbered_lines, read_extract_files

HEADER = ",".join(title for _, title in EXTRACT_FIELDS)
GOOD = "A01,5-Jan-21,9-Jan-21,1,Retail,USD,W1,1,1,3,3.00,1.005,9.00"


def write(folder, name, lines, ending="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as handle:
        handle.write(ending.join(lines) + ending)
    return path


def test_fields_quotes_and_malformed_lines(spark, scratch):
    lines = [
        HEADER,
        GOOD,
        'A02,5-Jan-21,9-Jan-21,1,"Retail, EU",USD,W1,1,1,3,3.00,1.005,9.00',
        'A03,5-Jan-21,9-Jan-21,1,"a""b",USD,W1,1,1,3,3.00,1.005,9.00',
        " A04 ,5-Jan-21,9-Jan-21,1,\tRetail,USD,W1,1,1,3,3.00,1.005,9.00",
        "A05,5-Jan-21,9-Jan-21,1,Retail,USD,W1,1,1,3,3.00,1.005",
        GOOD.replace("A01", "A06") + ",EXTRA",
        "A07,,9-Jan-21,1,Retail,USD,W1,1,1,3,3.00,1.005,9.00",
    ]
    write(scratch, "day1.csv", lines)
    got = {r.line_number: r for r in read_extract_files(spark, scratch).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 7, 8]
    assert got[2].order_number == "A01" and got[2].total_revenue == "9.00" and got[2].corrupt_line is None
    assert got[3].channel == "Retail, EU"
    assert got[4].channel == 'a"b'
    assert got[5].order_number == " A04 " and got[5].channel == "\tRetail"
    assert got[6].corrupt_line == lines[5]
    assert got[7].corrupt_line == lines[6]
    assert got[8].order_date in (None, "") and got[8].corrupt_line is None


def test_crlf_endings_and_file_mapping(spark, scratch):
    path = write(scratch, "day2.csv", [HEADER, GOOD, GOOD.replace("A01", "A02")], ending="\r\n")
    files = spark.createDataFrame([("file:" + path, 42)], "file_path string, batch_id bigint")
    got = read_extract_files(spark, path, file_batches=files).orderBy("line_number").collect()
    assert [(r.batch_id, r.line_number, r.order_number) for r in got] == [(42, 2, "A01"), (42, 3, "A02")]
    assert all(r.total_revenue.rstrip("\r") == "9.00" and r.corrupt_line is None for r in got)


def test_line_numbers_across_many_splits(spark, scratch):
    count = 4000
    lines = [HEADER] + [GOOD.replace("A01", f"B{i:05d}") for i in range(count)]
    write(scratch, "big.csv", lines)
    write(scratch, "small.csv", [HEADER, GOOD])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        numbered = numbered_lines(spark, scratch)
        big = numbered.filter(F.col("source_file").endswith("big.csv")).orderBy("line_number").collect()
        assert [r.line_number for r in big] == list(range(1, count + 2))
        assert all(r.line == lines[r.line_number - 1] for r in big)
        assert numbered.filter(F.col("source_file").endswith("small.csv")).count() == 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_no_line_is_lost_when_cores_come_or_go(spark, scratch):
    """Files are dealt over 12 cores when the lines are numbered and over others when they are read."""
    for name in range(12):
        write(scratch, f"{name}.csv", [HEADER] + [GOOD.replace("A01", f"{name}-{i}") for i in range(2, 52)])
    cores = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(cores, 12)
        read = read_extract_files(spark, scratch)
        for now in (1, 5, 12):
            spark.conf.set(cores, now)
            got = [(r.order_number.split("-"), r.line_number) for r in read.collect()]
            assert len(got) == 600 and all(int(number[1]) == line for number, line in got)
    finally:
        spark.conf.unset(cores)
