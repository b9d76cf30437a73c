"""Streaming ingestion of extract files as they arrive.

Extract lines arrive as files in a source folder (one Parquet file with the extract-line columns
per delivered file). A Structured Streaming file source picks them up oldest first, as many to a
micro-batch as hold a given number of bytes: each micro-batch scans the stored table once, so their number
must not grow with that of the files. Every micro-batch runs the same validated load as a batch job through ``foreachBatch``:

- stage and validate the lines, write invalid ones to the quarantine;
- keep the first valid line per order (earliest received file, then lowest line);
- append orders the stored table does not hold yet as the part named after the micro-batch;
- optionally add those orders to a stored monthly summary (only the months they touch).

The stream's checkpoint records which files each micro-batch read, and a micro-batch repeated
after a failure gets the same files and the same id. All of its writes replace folders named
after that id and compare against the table without its own part, and the summary skips months
already carrying its refresh number, so each order is appended and counted exactly once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.plans.load import orders_not_stored, stage_lines, stamp, write_quarantine
from orderlens.plans.storage import PART_COLUMN, OrderTable, part_name
from orderlens.plans.summary import apply_new_orders
from orderlens.schema import EXTRACT_LINE_SCHEMA, ORDER_COLUMNS


@dataclass
class ExtractStream:
    """Appends new valid orders from arriving extract files to ``table``."""

    table: OrderTable
    batches: DataFrame
    work_path: str
    summary_path: str | None = None

    @property
    def checkpoint_path(self) -> str:
        return f"{self.work_path}/stream_checkpoint"

    def process(self, lines: DataFrame, epoch_id: int) -> None:
        part = part_name(self.work_path, epoch_id)
        staged = stage_lines(lines, f"{self.work_path}/stage/epoch={epoch_id}")
        write_quarantine(staged, f"{self.work_path}/quarantine/epoch={epoch_id}")
        new_orders = orders_not_stored(staged, self.batches, self.table.read(without_part=part))
        self.table.write_part(stamp(new_orders, dt.datetime.now()), part)
        if self.summary_path is not None:
            added = self.table.appended().filter(F.col(PART_COLUMN) == part).select(*ORDER_COLUMNS)
            apply_new_orders(added, self.summary_path, refresh=epoch_id + 1, writer=self.work_path)

    def start(self, source_path: str, bytes_per_trigger: int = 1 << 30, available_now: bool = True) -> StreamingQuery:
        """Start the stream over ``source_path``; with ``available_now`` it stops when caught up.

        A micro-batch takes the files that wait, up to ``bytes_per_trigger``, but at least one.
        """
        spark = self.table.spark
        lines = (
            spark.readStream.schema(EXTRACT_LINE_SCHEMA)
            .option("maxBytesPerTrigger", bytes_per_trigger)
            .parquet(source_path)
        )
        writer = lines.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def new_orders(self) -> DataFrame:
        """Orders the stream appended, with the batch_id and line_number each came from."""
        return self.table.appended().select(*ORDER_COLUMNS[:-1], "batch_id", "line_number")
