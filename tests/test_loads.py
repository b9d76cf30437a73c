"""First-wins loading, merging, restartable per-file loads and the incremental summary.

Extract lines and files below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens.operators.dedupe import first_valid_line_per_order
from orderlens.operators.validate import typed_lines
from orderlens.plans import resume
from orderlens.plans.load import load_order_extract, merge_new_orders, orders_not_stored, stage_lines
from orderlens.plans.resume import BatchLoader, Feed, load_in_turns
from orderlens.plans.storage import OrderTable, part_name, write_date_layout
from orderlens.plans.summary import apply_new_orders, create_summary, read_summary
from orderlens.schema import BATCH_SCHEMA, EXTRACT_LINE_SCHEMA, ORDER_SCHEMA
from orderlens.streaming.extract_stream import ExtractStream


def line(batch, number, order, revenue="9.00", quantity="3", corrupt=None):
    return (batch, number, order, "5-Jan-21", "9-Jan-21", "1", "Retail", "USD", "W1", "1", "1", quantity, "3.00",
            "1.005", revenue, corrupt)


def extract(spark, rows):
    return spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA)


def batches(spark):
    # File 2 arrived before file 1; file 3 re-delivers file 1's name.
    rows = [
        (1, "f1.csv", dt.date(2021, 1, 4), dt.datetime(2021, 1, 6, 9), 3),
        (2, "f2.csv", dt.date(2021, 1, 5), dt.datetime(2021, 1, 5, 9), 2),
        (3, "f1.csv", dt.date(2021, 1, 4), dt.datetime(2021, 1, 7, 9), None),
    ]
    return spark.createDataFrame(rows, BATCH_SCHEMA)


LINES = [
    line(1, 2, "X1", revenue="1.00"),
    line(1, 3, "X2", quantity="12abc"),
    line(1, 4, "X3"),
    line(2, 2, "X1", revenue="2.00"),
    line(2, 3, "X2", revenue="5.00"),
    line(3, 2, "X3", revenue="7.00"),
    line(3, 3, "x3", revenue="8.00"),
    line(3, 4, "X4", corrupt="X4,too,few"),
]


def test_first_valid_line_wins(spark):
    kept = first_valid_line_per_order(typed_lines(extract(spark, LINES)), batches(spark))
    got = {r.order_number: (r.batch_id, r.line_number, str(r.total_revenue)) for r in kept.collect()}
    assert got == {"X1": (2, 2, "2.00"), "X2": (2, 3, "5.00"), "X3": (1, 4, "9.00"), "x3": (3, 3, "8.00")}


def test_full_load_quarantine_and_reload(spark, scratch):
    lines, files = extract(spark, LINES), batches(spark)
    paths = dict(table_path=f"{scratch}/orders", quarantine_path=f"{scratch}/q", stage_path=f"{scratch}/stage")
    first = load_order_extract(lines, files, **paths)
    assert first.table.count() == 4
    assert sorted((r.batch_id, r.line_number) for r in first.quarantine.collect()) == [(1, 3), (3, 4)]
    assert first.imported_rows.first().imported_rows == 4
    again = load_order_extract(lines, files, **paths)
    assert again.table.count() == 4


def test_merge_keeps_stored_orders(spark, scratch):
    stored = spark.createDataFrame(
        [("X1", dt.date(2020, 1, 1), dt.date(2020, 1, 2), 9, "Retail", "USD", "W1", 1, 1, 1, None, None, None, None)],
        ORDER_SCHEMA,
    ).fillna(0)
    base = f"{scratch}/base"
    stored.write.parquet(base)
    table = OrderTable(spark, f"{scratch}/parts", [base])
    merged = merge_new_orders(table, extract(spark, LINES), batches(spark), part_name("merge", 1), f"{scratch}/q", f"{scratch}/s")
    got = {r.order_number: r.customer_name_index for r in merged.collect()}
    assert got == {"X1": 9, "X2": 1, "X3": 1, "x3": 1}


def test_new_orders_of_many_lines(spark, scratch):
    staged = stage_lines(extract(spark, LINES), f"{scratch}/stage")
    stored = spark.createDataFrame([("X1",), ("X9",), (None,)], "order_number string")
    for few_lines in (0, 100):
        new = orders_not_stored(staged, batches(spark), stored, few_lines)
        assert {(r.order_number, r.batch_id, r.line_number) for r in new.collect()} == {("X2", 2, 3), ("X3", 1, 4), ("x3", 3, 3)}
    # Of many lines, the orders are dealt out once for both steps, and the stored numbers once.
    plan = orders_not_stored(staged, batches(spark), stored, 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(order_number") == 2


def test_restarted_load_matches_uninterrupted_load(spark, scratch):
    lines, files = extract(spark, LINES), batches(spark)
    whole = BatchLoader(OrderTable(spark, f"{scratch}/a/parts"), f"{scratch}/a/work").run(lines, files)
    stopped = BatchLoader(OrderTable(spark, f"{scratch}/b/parts"), f"{scratch}/b/work")
    stopped.run(lines, files, stop_after=1)
    assert stopped.load_log().count() == 1
    resumed = BatchLoader(OrderTable(spark, f"{scratch}/b/parts"), f"{scratch}/b/work").run(lines, files)
    assert sorted(tuple(r) for r in resumed.collect()) == sorted(tuple(r) for r in whole.collect())
    log = {r.batch_id: (r.lines_read, r.lines_valid, r.lines_rejected, r.lines_inserted, r.lines_duplicate) for r in whole.collect()}
    assert log == {2: (2, 2, 0, 2, 0), 1: (3, 2, 1, 1, 1), 3: (3, 2, 1, 1, 1)}


def test_file_that_arrives_after_a_stop_but_goes_first(spark, scratch, monkeypatch):
    lines, files = extract(spark, [line(1, 2, "X1"), line(2, 2, "X1", revenue="2.00")]), batches(spark)
    table = OrderTable(spark, f"{scratch}/parts")
    loader, write = BatchLoader(table, f"{scratch}/work"), resume.replace_folders

    def stop_at_log(rows, column, path):
        if path == loader.log_path:
            raise InterruptedError
        write(rows, column, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(resume, "replace_folders", stop_at_log)
        loader.run(lines, files.where("batch_id = 1"))
    assert [r.batch_id for r in table.appended().collect()] == [1]
    assert {r.batch_id: r.lines_inserted for r in loader.run(lines, files).collect()} == {1: 0, 2: 1, 3: 0}
    assert [(r.batch_id, str(r.total_revenue)) for r in table.appended().collect()] == [(2, "2.00")]


def test_summary_refresh_is_applied_once(spark, scratch):
    orders = spark.createDataFrame(
        [("O1", dt.date(2020, 1, 5), dt.date(2020, 1, 6), 1, "R", "USD", "W", 1, 1, 2, None, None, None, None)], ORDER_SCHEMA
    ).withColumn("unit_cost", F.lit(1.005).cast("decimal(14,3)")).withColumn("total_revenue", F.lit(9).cast("decimal(16,2)"))
    path = os.path.join(scratch, "summary")
    create_summary(orders, path)
    new = orders.withColumn("order_number", F.lit("O2")).withColumn("order_date", F.lit(dt.date(2020, 2, 1)))
    apply_new_orders(new.unionByName(orders.withColumn("order_number", F.lit("O3"))), path, refresh=1)
    apply_new_orders(new.unionByName(orders.withColumn("order_number", F.lit("O3"))), path, refresh=1)
    got = [tuple(r) for r in read_summary(spark, path).collect()]
    assert [(m, n, str(rev), str(p)) for m, n, rev, p in got] == [("2020-01", 2, "18.00", "13.98"), ("2020-02", 1, "9.00", "6.99")]


def test_a_stream_and_a_merge_refresh_one_summary(spark, scratch):
    files, path = batches(spark), f"{scratch}/summary"
    create_summary(spark.createDataFrame([], ORDER_SCHEMA), path)
    table = OrderTable(spark, f"{scratch}/parts")
    stream = ExtractStream(table, files, f"{scratch}/stream", path)
    stream.process(extract(spark, [line(2, 2, "S1")]), 0)
    part = part_name("merge", 1)
    merge_new_orders(table, extract(spark, [line(3, 2, "M1")]), files, part, f"{scratch}/q", f"{scratch}/s")
    apply_new_orders(table.appended().where(F.col("part") == part), path, refresh=1)
    stream.process(extract(spark, [line(2, 2, "S1")]), 0)
    assert [(r.sales_month, r.total_orders) for r in read_summary(spark, path).collect()] == [("2021-01", 2)]


def test_small_deliveries_share_a_micro_batch(spark, scratch):
    extract(spark, [line(1, i, f"S{i}") for i in range(200)]).repartition(20).write.parquet(f"{scratch}/arrivals")
    table = OrderTable(spark, f"{scratch}/parts")
    ExtractStream(table, batches(spark), f"{scratch}/stream").start(f"{scratch}/arrivals").awaitTermination()
    assert [r["count"] for r in table.appended().groupBy("part").count().collect()] == [200]


def test_loaders_take_turns_and_restart(spark, scratch):
    lines, files = extract(spark, LINES), batches(spark)
    table = OrderTable(spark, f"{scratch}/parts")

    def feeds():
        return [
            Feed(BatchLoader(table, f"{scratch}/{name}"), lines, files.where(F.col("batch_id").isin(*ids)))
            for name, ids in (("first", [1, 3]), ("second", [2]))
        ]

    assert load_in_turns(feeds(), stop_after=2).count() == 2
    got = sorted(tuple(row) for row in load_in_turns(feeds()).collect())
    assert got == [(1, 3, 1, 3), (2, 2, 2, 2), (3, 3, 1, 4)]
    assert table.read().count() == 4


def test_delivery_without_lines(spark, scratch):
    lines, files = extract(spark, [x for x in LINES if x[0] != 1]), batches(spark)
    log = BatchLoader(OrderTable(spark, f"{scratch}/parts"), f"{scratch}/work").run(lines, files)
    got = {r.batch_id: (r.lines_read, r.lines_valid, r.lines_rejected, r.lines_inserted, r.lines_duplicate) for r in log.collect()}
    assert got == {2: (2, 2, 0, 2, 0), 1: (0, 0, 0, 0, 0), 3: (3, 2, 1, 2, 0)}
    empty = load_order_extract(lines.limit(0), files, f"{scratch}/orders", f"{scratch}/q", f"{scratch}/stage")
    assert (empty.table.count(), empty.quarantine.count()) == (0, 0)


def test_loaders_share_a_table(spark, scratch):
    lines, files = extract(spark, LINES), batches(spark)
    table = OrderTable(spark, f"{scratch}/parts")
    BatchLoader(table, f"{scratch}/work").run(lines, files.where("batch_id = 1"))
    ExtractStream(table, files, f"{scratch}/stream").process(extract(spark, [line(2, 2, "S1")]), 1)
    merged = merge_new_orders(table, extract(spark, [line(3, 2, "M1")]), files, part_name("merge", 1), f"{scratch}/q", f"{scratch}/s")
    assert sorted(r.order_number for r in merged.collect()) == ["M1", "S1", "X1", "X3"]


def test_layout_splits_a_busy_day(spark, scratch):
    orders = load_order_extract(extract(spark, [line(1, i, f"D{i}") for i in range(400)]), batches(spark), f"{scratch}/o", f"{scratch}/q", f"{scratch}/s").table
    stored = write_date_layout(orders, f"{scratch}/layout", files_per_year=4)
    assert stored.count() == 400
    assert len(os.listdir(f"{scratch}/layout/order_year=2021")) > 2 * 2


def test_layout_keeps_date_order_when_sorts_spill(spark, scratch, data_root):
    """Every sort of the write is made to spill, as it would with files larger than the memory of a task."""
    settings = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().conf()
    limit = "spark.shuffle.spill.numElementsForceSpillThreshold"
    orders = spark.read.parquet(f"{data_root}/sf0.01/order_book.parquet")
    settings.set(limit, "500")
    try:
        stored = write_date_layout(orders, f"{scratch}/layout", files_per_year=3)
    finally:
        settings.remove(limit)
    files = stored.inputFiles()
    assert len(files) >= 4 and stored.count() == orders.count()
    for path in files:
        dates = pq.read_table(path.removeprefix("file://"), columns=["order_date"])["order_date"].to_pylist()
        assert dates == sorted(dates)
