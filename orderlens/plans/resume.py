"""Restartable loading of delivered files with a load log.

Files count in arrival order (``received_at``, then ``batch_id``), as if they were applied one after the
other. A run handles all files that are not logged yet together: it stages and validates their lines,
quarantines the invalid ones, finds the first line of every order and compares these with the stored
table, each in one pass, however many files there are. Then it appends one table part for each file and
last of all records the log rows, so a file counts as applied only when everything before it is on disk.

A rerun skips logged files and repeats the others from scratch. It first empties the parts that a stopped
run has left, so each order is stored once, even if a file that goes before them has arrived since.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.operators.dedupe import first_per_order
from orderlens.operators.joins import keys_not_in
from orderlens.operators.validate import rejected_lines
from orderlens.plans.load import LINE_STATUS, stage_lines, staged_valid, stamp
from orderlens.plans.storage import OrderTable, part_name, replace_folders

LOG_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("lines_read", LongType()),
        StructField("lines_valid", LongType()),
        StructField("lines_rejected", LongType()),
        StructField("lines_inserted", LongType()),
        StructField("lines_duplicate", LongType()),
    ]
)


@dataclass
class BatchLoader:
    """Applies delivered files to ``table`` in arrival order, logging each file under ``work_path``."""

    table: OrderTable
    work_path: str

    @property
    def log_path(self) -> str:
        return f"{self.work_path}/load_log"

    def load_log(self) -> DataFrame:
        spark = self.table.spark
        try:
            return spark.read.schema(LOG_SCHEMA).parquet(self.log_path).select(*LOG_SCHEMA.fieldNames())
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
                return spark.createDataFrame([], LOG_SCHEMA)
            raise

    def arrivals(self, batches: DataFrame) -> list[tuple[dt.datetime | None, int]]:
        """Arrival time and batch id of the files not yet logged (one small row per delivered file)."""
        pending = batches.join(self.load_log().select("batch_id"), "batch_id", "left_anti").where("batch_id is not null")
        return [tuple(row) for row in pending.groupBy("batch_id").agg(F.min("received_at").alias("at")).select("at", "batch_id").collect()]

    def run(self, lines: DataFrame, batches: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Apply pending files in arrival order; ``stop_after`` applies at most that many this run.

        Returns the load log, one row per applied file.
        """
        feeds = [Feed(self, lines, batches)]
        _apply(feeds, _turns(feeds)[:stop_after])
        return self.load_log()


@dataclass
class Feed:
    """A loader with the lines and the list of the files that it has to load."""

    loader: BatchLoader
    lines: DataFrame
    batches: DataFrame


def _turns(feeds: Sequence[Feed]) -> list[tuple[int, int]]:
    """Feed and batch id of all files not yet logged, in arrival order; files of unknown arrival come last."""
    found = [(at is None, at or dt.datetime.min, batch_id, i) for i, feed in enumerate(feeds) for at, batch_id in feed.loader.arrivals(feed.batches)]
    return [(i, batch_id) for _, _, batch_id, i in sorted(found)]


def _apply(feeds: Sequence[Feed], turns: Sequence[tuple[int, int]]) -> None:
    """Adds the files of ``turns`` to the table that all feeds share, and then to the logs of their loaders."""
    if not turns:
        return
    table, load_time = feeds[0].loader.table, dt.datetime.now()
    parts = [part_name(feeds[i].loader.work_path, batch_id) for i, batch_id in turns]
    valid, logs = [], []
    for i, feed in enumerate(feeds):
        own = [(batch_id, turn, parts[turn]) for turn, (f, batch_id) in enumerate(turns) if f == i]
        if not own:
            continue
        work = feed.loader.work_path
        # A folder for each run: a stopped run may have left its own behind.
        staged = stage_lines(feed.lines.where(F.col("batch_id").isin([x[0] for x in own])), f"{work}/stage/{uuid.uuid4().hex}")
        replace_folders(rejected_lines(staged.where(F.col(LINE_STATUS) == "rejected")).hint("rebalance", "batch_id"), "batch_id", f"{work}/quarantine")
        files = F.broadcast(table.spark.createDataFrame(own, "batch_id long, turn long, part string"))
        valid.append(staged_valid(staged).join(files, "batch_id"))
        read = staged.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col(LINE_STATUS) == "valid").alias("lines_valid")
        )
        logs.append((f"{work}/load_log", files.join(read, "batch_id", "left")))
    # Kept once: the key check below reads the kept orders more than once.
    kept = first_per_order(reduce(DataFrame.unionByName, valid), F.struct("turn", "line_number"), "part").checkpoint()
    table.empty_parts(parts)
    table.write_parts(stamp(keys_not_in(kept, table.read(), "order_number"), load_time))
    inserted = table.appended().where(F.col("part").isin(parts)).groupBy("part").agg(F.count(F.lit(1)).alias("lines_inserted"))
    for path, files in logs:
        log = files.join(inserted, "part", "left").fillna(0)
        log = log.withColumn("lines_rejected", F.col("lines_read") - F.col("lines_valid"))
        log = log.withColumn("lines_duplicate", F.col("lines_valid") - F.col("lines_inserted"))
        replace_folders(log.select(*LOG_SCHEMA.fieldNames(), "part").coalesce(1), "part", path)


def load_in_turns(feeds: Sequence[Feed], stop_after: int | None = None) -> DataFrame:
    """Lets several loaders add their files to one stored table, in the order in which all files arrived.

    Each loader keeps its own log and names its parts after its own work folder, so none overwrites another's
    orders, and a rerun goes on where any of them stopped. ``stop_after`` applies at most that many files.
    Returns one row per applied file: its lines, the orders it added and the size of the table after it.
    """
    _apply(feeds, _turns(feeds)[:stop_after])
    log = feeds[0].loader.load_log().join(feeds[0].batches, "batch_id")
    for feed in feeds[1:]:
        log = log.unionByName(feed.loader.load_log().join(feed.batches, "batch_id"))
    log = log.checkpoint()
    before = feeds[0].loader.table.read().count() - (log.agg(F.sum("lines_inserted")).first()[0] or 0)
    # One row per file: the window runs over the short log, not over orders.
    added = F.sum("lines_inserted").over(Window.orderBy(F.col("received_at").asc_nulls_last(), "batch_id"))
    return log.select("batch_id", "lines_read", F.col("lines_inserted").alias("orders_added"), (added + before).alias("table_orders"))
