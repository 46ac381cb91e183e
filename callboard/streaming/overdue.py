"""Alarms for daily files that did not arrive, while landings stream in.

Time is what the deliveries say: a deadline has passed once something landed after it.
The stream's state holds, per dataset, that clock, the first arrival of each business
day and the days already reported, so an alarm is raised once, also after a restart.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from callboard.streaming.landing import read_batches, run_until_caught_up, write_batch

HOUR = 3_600_000_000
DATASETS = ("deals", "call_areas")
# The business days that files are expected for.
FIRST_DAY, LAST_DAY = datetime.date(2026, 1, 5), datetime.date(2026, 3, 29)
EPOCH = datetime.date(1970, 1, 1)

_EVENT = "dataset string, day int, alarm_at bigint, arrived_at bigint"
_STORED = "dataset string, batch_date date, alarm_at timestamp, arrived_at timestamp"


class OverdueFiles:
    """One alarm for each dataset and business day without a file by its deadline,
    ``hours`` after the day starts (00:00 UTC).

    Every micro-batch writes its news below ``folder``: an alarm when it is raised, and a
    late file's arrival.  Deliveries may be read in any order: an alarm whose file turns
    out to have landed in time is left out of the result.
    """

    def __init__(
        self,
        folder: str,
        first_day: datetime.date = FIRST_DAY,
        last_day: datetime.date = LAST_DAY,
        datasets: Iterable[str] = DATASETS,
        hours: int = 48,
    ):
        self.folder = folder.rstrip("/")
        self.datasets = tuple(datasets)
        days = range((first_day - EPOCH).days, (last_day - EPOCH).days + 1)
        self.deadlines = {day: (24 * day + hours) * HOUR for day in days}

    def news(self, deliveries: DataFrame) -> DataFrame:
        """Alarms and late arrivals from a stream of landed lines.  A delivery counts by
        its first line, the header."""
        deadlines = self.deadlines

        def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
            clock, arrived, reported = json.loads(state.get[0]) if state.exists else [0, {}, {}]
            for frame in frames:
                clock = max(clock, int(frame.landed.max()))
                own = frame[frame.dataset == key[0]].groupby("day").landed.min()
                for day, landed in own.items():
                    arrived[str(day)] = min(int(landed), arrived.get(str(day), int(landed)))
            rows = []
            for day, deadline in deadlines.items():
                landed = arrived.get(str(day))
                overdue = clock > deadline and (landed is None or landed > deadline)
                if (overdue or str(day) in reported) and reported.get(str(day), -1) != landed:
                    reported[str(day)] = landed
                    rows.append((key[0], day, deadline, landed))
            state.update((json.dumps([clock, arrived, reported]),))
            table = pd.DataFrame(rows, columns=["dataset", "day", "alarm_at", "arrived_at"])
            yield table.astype({"day": "int32", "alarm_at": "int64", "arrived_at": "Int64"})

        ticks = deliveries.where("line_no = 1").select(
            F.explode(F.array(*map(F.lit, self.datasets))).alias("watched"),
            "dataset",
            F.unix_date("batch_date").alias("day"),
            F.unix_micros("landed_at").alias("landed"),
        )
        return ticks.groupBy("watched").applyInPandasWithState(
            update, _EVENT, "held string", "update", GroupStateTimeout.NoTimeout
        )

    def _write(self, news: DataFrame, batch_id: int) -> None:
        stamped = news.select(
            "dataset",
            F.date_from_unix_date("day").alias("batch_date"),
            F.timestamp_micros("alarm_at").alias("alarm_at"),
            F.timestamp_micros("arrived_at").alias("arrived_at"),
        )
        write_batch(stamped, f"{self.folder}/news", batch_id)

    def run(self, stream: DataFrame) -> DataFrame:
        """Work off what has landed, then return the alarms so far."""
        writer = self.news(stream).writeStream.outputMode("update").foreachBatch(self._write)
        run_until_caught_up(writer, f"{self.folder}/checkpoint")
        return self.result(stream.sparkSession)

    def result(self, spark: SparkSession) -> DataFrame:
        """Columns: dataset, batch_date, alarm_at, arrived_at (null if nothing came)."""
        news = read_batches(spark, f"{self.folder}/news", _STORED)
        alarms = news.groupBy("dataset", "batch_date", "alarm_at").agg(F.min("arrived_at").alias("arrived_at"))
        return alarms.where("arrived_at is null or arrived_at > alarm_at")


STREAM_MISSING_FILES_SQL = f"""
WITH expected AS (
  SELECT dataset, CAST(day AS DATE) AS batch_date, day + INTERVAL 48 HOUR AS alarm_at
  FROM range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 1 DAY) d(day), (VALUES ('deals'), ('call_areas')) s(dataset)
),
came AS (SELECT dataset, batch_date, min(landed_at) AS arrived_at FROM csv_landing GROUP BY ALL)
SELECT dataset, batch_date, alarm_at, arrived_at FROM expected LEFT JOIN came USING (dataset, batch_date)
WHERE alarm_at < (SELECT max(landed_at) FROM csv_landing) AND (arrived_at IS NULL OR arrived_at > alarm_at)
"""
