"""Incrementally maintained tables in which each row depends on one city's readings near its time.

A reading may arrive days late, out of order or as a revision, and so insert, update or delete a
result row. Readings are therefore appended to a log stored with the checkpoint, and each
micro-batch recomputes only the cells it can affect, where a cell is a (city, time bucket) pair.
Only readings around those cells are shuffled, only changed rows are written, and reprocessing a
batch is idempotent.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.times import time_bucket
from plumeline.schemas import CITY_KEY
from plumeline.sources.logs import MergeLog, VersionedTable, Transform
from plumeline.sources.tables import cached
from plumeline.streaming.running import (
    Cells,
    DailyTableSpec,
    UpsertTableSpec,
    for_each_batch,
)


@dataclass(frozen=True)
class DerivedTable:
    """Incrementally maintains `results` as `derive(reduce(all input rows))`.

    `readings` is the table spec for the output of `reduce`, which must ignore duplicates and accept
    its own output as input. Each result has the timestamp of one reading and may depend on other
    readings up to `reach` before or after it. `reach` must divide a day evenly.
    """

    readings: DailyTableSpec
    reduce: Transform
    results: UpsertTableSpec
    derive: Transform
    reach: timedelta

    def start(
        self, stream: DataFrame, table: str, checkpoint: str, every: str | None
    ) -> StreamingQuery:
        log = MergeLog(
            stream.sparkSession, f"{checkpoint}/readings", self.readings.at, self.reduce
        )
        target = self.results.at(stream.sparkSession, table)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not log.partitions():
                log.add(self.reduce(batch))
                target.put(self.derive(log.entries()), batch_id)
                return
            with cached(self.reduce(batch)) as updates:
                self._revise(target, log, updates, batch_id)
                log.add(updates)

        return for_each_batch(stream, process_batch, checkpoint, every)

    def _revise(
        self, target: VersionedTable, log: MergeLog, updates: DataFrame, batch_id: int
    ) -> None:
        stale_cells = self._cells_around(updates, 1)
        input_cells = self._cells_around(updates, 2)
        history = input_cells.picker(self.readings.instant)(
            log.entries(input_cells.days)
        )
        filter_stale = stale_cells.picker(self.results.instant)
        recomputed = filter_stale(
            self.derive(self.reduce(history.unionByName(updates)))
        )
        target.revise(
            target.read(stale_cells.days, filter_stale, before=batch_id),
            recomputed,
            batch_id,
        )

    def _cells_around(self, readings: DataFrame, radius: int) -> Cells:
        bucket = time_bucket(self.readings.instant, self.reach)
        nearby_buckets = F.explode(F.sequence(bucket - radius, bucket + radius)).alias(
            "block"
        )
        return Cells.of(readings.select(*CITY_KEY, nearby_buckets), self.reach)
