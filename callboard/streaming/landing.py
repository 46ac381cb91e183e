"""Structured Streaming loads over the stream of delivered CSV lines.

``csv_landing`` is read as a file stream (new Parquet files of lines are
picked up as they land).  Progress lives in the stream checkpoint, so a
stopped job resumes at the first unprocessed file.  Two building blocks:

* Streaming aggregations (state in the checkpoint's state store) for
  per-key state: first arrival of each deal id, per-delivery line counts in
  hourly windows.  Their ``update`` output is logged per micro-batch and the
  final result is the latest value per key.
* ``foreachBatch`` with partial sums per delivery for "first delivery of each
  file only": which delivery is the first may change while older ones are
  still being read, so it is settled when the result is put together.

Every output written by micro-batch ``n`` lives in ``.../batch_id=n`` and is
replaced, never appended, so a batch retried after a failure leaves each
line counted once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.operators.joins import filter_by_keys
from callboard.plans.landing_jobs import LATE_AFTER_HOURS, late_delivery
from callboard.sources.landing import is_data_line, parse_landed, quarantine
from callboard.sources.tables import TableSpec

LANDING_SCHEMA = (
    "file_name string, dataset string, batch_date date, landed_at timestamp, line_no int, line string"
)
DELIVERY_SCHEMA = "file_name string, landed_at timestamp"


def landing_stream(
    spark: SparkSession,
    source: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The delivered lines in the Parquet files under ``source`` (a folder,
    or a glob of files and folders; with ``file_pattern`` only files whose
    name matches it) as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("latestFirst", "false")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows written by micro-batches below ``root``; empty when nothing was
    written yet."""
    full = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the output of one micro-batch."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available, then stop (progress stays in the
    checkpoint for the next run)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class FirstDeliveryJob:
    """Running deal lines and units over the first delivery of each file.

    Each micro-batch records the deliveries it saw and partial sums for each
    of them.  The result adds up the partial sums of every file's earliest
    delivery by ``landed_at``, in whatever order the deliveries were read.
    """

    #: What the result is grouped by: declared columns and ``batch_date``.
    keys: tuple[str, ...] = ()

    def __init__(self, spec: TableSpec, folder: str):
        self.spec = spec
        self.folder = folder.rstrip("/")

    def counted(self, rows: DataFrame) -> DataFrame:
        """The parsed lines that count."""
        return rows

    def report(self, totals: DataFrame) -> DataFrame:
        """The result from ``keys``, ``lines`` and ``units``."""
        return totals

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("dataset") == F.lit(self.spec.dataset))
        write_batch(lines.select("file_name", "landed_at").distinct(), f"{self.folder}/deliveries", batch_id)
        rows = self.counted(parse_landed(lines, self.spec, well_formed_only=True, keep=["batch_date"]))
        sums = rows.groupBy("file_name", "landed_at", *self.keys).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
        )
        write_batch(sums, f"{self.folder}/sums", batch_id)

    def run(self, stream: DataFrame) -> DataFrame:
        run_until_caught_up(stream.writeStream.foreachBatch(self.process), f"{self.folder}/checkpoint")
        return self.result(stream.sparkSession)

    def result(self, spark: SparkSession) -> DataFrame:
        types = {"batch_date": "date", **dict(zip(self.spec.column_names, self.spec.column_types))}
        keys = ", ".join(f"{k} {types[k]}" for k in self.keys)
        first = (
            read_batches(spark, f"{self.folder}/deliveries", DELIVERY_SCHEMA)
            .groupBy("file_name")
            .agg(F.min("landed_at").alias("landed_at"))
        )
        sums = read_batches(spark, f"{self.folder}/sums", f"{DELIVERY_SCHEMA}, {keys}, lines bigint, units bigint")
        kept = sums.join(first, ["file_name", "landed_at"], "left_semi")
        return self.report(
            kept.groupBy(*self.keys).agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
        )


class UnitsPerCountry(FirstDeliveryJob):
    """Running deal lines and units per country (as written)."""

    keys = ("country",)


class DailyUnits(FirstDeliveryJob):
    """Units per business day and country; late deliveries count nothing."""

    keys = ("batch_date", "country")

    def __init__(self, spec: TableSpec, folder: str, late_hours: int = LATE_AFTER_HOURS):
        super().__init__(spec, folder)
        self.late_hours = late_hours

    def counted(self, rows: DataFrame) -> DataFrame:
        return rows.where(~late_delivery(self.late_hours))

    def report(self, totals: DataFrame) -> DataFrame:
        return totals.select("batch_date", "country", "units")


class TopProducts(FirstDeliveryJob):
    """The k products with most units in one country, kept up to date."""

    keys = ("product_sold",)

    def __init__(self, spec: TableSpec, folder: str, country: str = "Netherlands", k: int = 3):
        super().__init__(spec, folder)
        self.country, self.k = country, k

    def counted(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col("country") == F.lit(self.country))

    def report(self, totals: DataFrame) -> DataFrame:
        best = totals.orderBy(F.col("units").desc_nulls_last(), F.col("product_sold").asc_nulls_last())
        return best.limit(self.k).select("product_sold", F.col("units").alias("amount"))


def _line_order(spec: TableSpec) -> F.Column:
    """A struct ordering lines by arrival (landed_at, file_name, line_no)
    that carries the parsed values; min picks the first arrival, max the
    newest."""
    return F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("file_name").alias("file_name"),
        F.col("line_no").alias("line_no"),
        *[F.col(c).alias(c) for c in spec.column_names if c != "id"],
    )


def _line_order_ddl(spec: TableSpec) -> str:
    """Schema of a per-id log holding ``_line_order`` structs as ``best``."""
    fields = ", ".join(f"{n}: {t}" for n, t in zip(spec.column_names, spec.column_types) if n != "id")
    return f"id bigint, best struct<landed_at: timestamp, file_name: string, line_no: int, {fields}>"


def _unpack(spec: TableSpec) -> list:
    return [F.col(f"best.{c}").alias(c) for c in spec.column_names if c != "id"]


class LandingIngest:
    """Restartable load of landed deal lines into the deals table.

    Each micro-batch writes the malformed lines of every declared dataset to
    the quarantine and the newest well-formed deal line per deal id to a
    candidates log; after the stream has caught up, the merged table (deals
    rows of ids without a candidate, plus the newest candidate per id) is
    written once.
    """

    def __init__(self, specs: dict[str, TableSpec], folder: str, dataset: str = "deals"):
        self.specs = specs
        self.spec = specs[dataset]
        self.folder = folder.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(quarantine(batch, self.specs), f"{self.folder}/quarantine", batch_id)
        rows = parse_landed(batch, self.spec, well_formed_only=True).where(F.col("id").isNotNull())
        best = rows.groupBy("id").agg(F.max(_line_order(self.spec)).alias("best"))
        write_batch(best, f"{self.folder}/candidates", batch_id)

    def winners(self, spark: SparkSession) -> DataFrame:
        cands = read_batches(spark, f"{self.folder}/candidates", _line_order_ddl(self.spec))
        best = cands.groupBy("id").agg(F.max("best").alias("best"))
        return best.select("id", *_unpack(self.spec))

    def run(self, stream: DataFrame, deals: DataFrame) -> DataFrame:
        spark = deals.sparkSession
        run_until_caught_up(stream.writeStream.foreachBatch(self.process), f"{self.folder}/checkpoint")
        cols = list(self.spec.column_names)
        winners = self.winners(spark).select(*cols)
        kept = filter_by_keys(deals, winners.select(F.col("id").alias("__id")), "id", keep=False)
        merged = kept.select(*cols).unionByName(winners)
        merged.write.mode("overwrite").parquet(f"{self.folder}/deals")
        return spark.read.parquet(f"{self.folder}/deals")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return read_batches(
            spark,
            f"{self.folder}/quarantine",
            "file_name string, dataset string, landed_at timestamp, line_no int, line string, reason string",
        ).drop("batch_id")


def first_arrivals(stream: DataFrame, spec: TableSpec, folder: str) -> DataFrame:
    """Each landed deal id once, from its first arrival (earliest landed_at,
    then file_name, then line_no).

    A streaming aggregation keeps the earliest line per id in the state
    store, so ids seen in earlier runs stay known after a restart; updates
    are logged per micro-batch and the result takes the earliest per id.
    """
    folder = folder.rstrip("/")
    rows = parse_landed(stream, spec, well_formed_only=True).where(F.col("id").isNotNull())
    first = rows.groupBy("id").agg(F.min(_line_order(spec)).alias("best"))

    def log_updates(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/updates", batch_id)

    run_until_caught_up(
        first.writeStream.outputMode("update").foreachBatch(log_updates), f"{folder}/checkpoint"
    )
    updates = read_batches(stream.sparkSession, f"{folder}/updates", _line_order_ddl(spec))
    best = updates.groupBy("id").agg(F.min("best").alias("best"))
    return best.select("id", *_unpack(spec), F.col("best.landed_at").alias("landed_at"))


def hourly_arrivals(stream: DataFrame, folder: str, watermark: str | None = None) -> DataFrame:
    """Deliveries and data lines per dataset and clock hour of landed_at.

    The stream counts data lines per delivery inside its one-hour tumbling
    window (a delivery's lines share landed_at, so one window).  By default
    nothing is dropped for lateness and the state keeps one row per
    delivery; with ``watermark`` (for example ``"2 days"``) lines landing
    that much behind the newest landed_at are dropped and older windows
    leave the state.  The result counts deliveries and sums their lines per
    window.
    """
    folder = folder.rstrip("/")
    if watermark:
        stream = stream.withWatermark("landed_at", watermark)
    # The delivery is keyed by landed_at as a number, so the window stays the
    # only event-time column of the aggregation.
    per_delivery = stream.groupBy(
        "dataset",
        F.window("landed_at", "1 hour").alias("window"),
        "file_name",
        F.expr("unix_micros(landed_at)").alias("landed_micros"),
    ).agg(F.count_if(is_data_line()).alias("data_lines"))

    def log_updates(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.select(
                "dataset",
                F.col("window.start").alias("window_start"),
                "file_name",
                F.expr("timestamp_micros(landed_micros)").alias("landed_at"),
                "data_lines",
            ),
            f"{folder}/updates",
            batch_id,
        )

    run_until_caught_up(
        per_delivery.writeStream.outputMode("update").foreachBatch(log_updates), f"{folder}/checkpoint"
    )
    spark = stream.sparkSession
    updates = read_batches(
        spark,
        f"{folder}/updates",
        "dataset string, window_start timestamp, file_name string, landed_at timestamp, data_lines bigint",
    )
    latest = updates.groupBy("dataset", "window_start", "file_name", "landed_at").agg(
        F.max("data_lines").alias("data_lines")
    )
    return latest.groupBy("dataset", "window_start").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("data_lines").alias("data_lines")
    )
