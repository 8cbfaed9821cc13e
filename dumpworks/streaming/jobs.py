"""Structured Streaming jobs over a landing folder of delivered files.

Delivered files land in a folder as Parquet files of the dump-table layout
(``file_name, line_no, file_mtime, value`` for line sources, ``file_name,
file_mtime, body`` for XML files). The file source takes new files in order of
their modification time and records the files it has processed in the
checkpoint, so a stopped job resumes where it left off: every line counts once,
late files included, and no watermark ever drops a late row.

Results are written so that replaying a micro-batch after a failure gives the
same files: appends go to a folder named after the batch id and are overwritten
on replay; small aggregate results are written whole as numbered versions of a
table, the newest complete version being current (see ``dumpworks.plans.tables``),
and large keyed results as per-batch folders of changed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpworks.functions.clock import local_date
from dumpworks.operators import markets
from dumpworks.operators.dumps import RECORD_TAGS, ingest_raw
from dumpworks.operators.fares import QUOTE, ROUTE
from dumpworks.operators.ingest import PRICE_COLUMNS, accepted, rejected
from dumpworks.plans.tables import read_current, versions
from dumpworks.plans.workspace import session_settings

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("file_mtime", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_mtime", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


BATCH_BYTES = 1 << 28
"""Size of the files taken at a time. Files may be tiny, so their number says little about the work in a batch."""


def landed(spark: SparkSession, landing: str, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Streaming frame of the files landing in ``landing``, oldest first."""
    schema = FILE_SCHEMA if source in RECORD_TAGS else LINE_SCHEMA
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def ingest_stream(spark: SparkSession, landing: str, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return ingest_raw(landed(spark, landing, source, batch_bytes), source)


def _version_writer(path: str, shape=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(f"{path}/v{batch_id + 1:06d}")

    return write


LISTING = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}
"""A task looks up many of a batch's files; by default each of up to 10,000 files gets a task of its own."""

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
"""Queries keep their state in RocksDB, with changes saved to the checkpoint folder."""


def _run(writer, checkpoint: str, name: str, once: bool = True):
    w = writer.option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    with session_settings(SparkSession.active(), LISTING):
        q = w.start()
        if once:
            q.awaitTermination()
    return q


def quarantine_stream(ingested: DataFrame, source: str, path: str, checkpoint: str, once: bool = True):
    """Append rejected records to a Parquet folder (the file sink commits each batch once)."""
    rej = rejected(ingested, source)
    return _run(rej.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint,
                f"quarantine_{source}", once)


def incremental_price_ingest(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str,
                             once: bool = True):
    """Append accepted price lines of each landed file to ``target`` and rejects to ``quarantine``."""
    ing = ingest_stream(spark, landing, "price_lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted(batch).select("file_name", "line_no", *PRICE_COLUMNS).write.mode("overwrite").parquet(
            f"{target}/batch={batch_id:09d}"
        )
        rejected(batch, "price_lines").write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id:09d}")
        batch.unpersist()

    return _run(ing.writeStream.foreachBatch(write), checkpoint, "incremental_price_ingest", once)


def read_price_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("batch")


def exchange_line_counts(spark: SparkSession, landing: str, result: str, checkpoint: str, exchange: str = "NASDAQ",
                         once: bool = True):
    """Running count of landed lines that start with ``exchange``."""
    lines = landed(spark, landing, "price_lines")
    counts = markets.count_exchange_lines(lines, exchange)
    return _run(counts.writeStream.outputMode("complete").foreachBatch(_version_writer(result)), checkpoint,
                "exchange_line_counts", once)


def best_dividend(spark: SparkSession, landing: str, result: str, checkpoint: str, once: bool = True):
    """Per-symbol dividend statistics kept in streaming state; each batch writes the current best stock."""
    stats = markets.dividend_stats(accepted(ingest_stream(spark, landing, "dividend_lines")))
    return _run(
        stats.writeStream.outputMode("complete").foreachBatch(_version_writer(result, markets.best_dividend_stock)),
        checkpoint, "best_dividend", once,
    )


def station_counts(spark: SparkSession, landing: str, result: str, quarantine: str, checkpoint: str,
                   once: bool = True):
    """Running count of valid station records; rejected records go to ``quarantine``.

    A batch parses its files once, for both. It adds its count to that of the version before its own, so a
    replayed batch gives the same version.
    """
    ing = ingest_stream(spark, landing, "station_files")
    raw = F.when(F.col("_error").isNotNull(), F.col("_raw")).alias("_raw")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.select("file_name", "ordinal", raw, "_error").persist()
        rejected(batch, "station_files").write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id:09d}")
        counts = markets.count_records(accepted(batch))
        earlier = [v for v in versions(session, result) if v <= batch_id]
        if earlier:
            counts = session.read.parquet(f"{result}/v{earlier[-1]:06d}").unionByName(counts)
        counts.groupBy("key").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{result}/v{batch_id + 1:06d}")
        batch.unpersist()

    return _run(ing.writeStream.foreachBatch(write), checkpoint, "station_counts", once)


def cheapest_fares(spark: SparkSession, landing: str, result: str, quarantine: str, checkpoint: str,
                   once: bool = True):
    """Lowest fare per route and departure day, updated as quote files land.

    Quotes are deduplicated in streaming state on their full content, then
    aggregated per route and day; each batch writes only the groups it changed
    (see :func:`read_cheapest_fares`). Nothing is dropped for lateness, so the state
    grows with the quotes; it is kept in RocksDB, on disk rather than in memory.
    """
    ing = ingest_stream(spark, landing, "fare_lines")
    q1 = quarantine_stream(ing, "fare_lines", quarantine, f"{checkpoint}/quarantine", once)
    quotes = accepted(ing).where(~F.isnan("price")).select(*QUOTE).dropDuplicates(QUOTE)
    agg = quotes.withColumn("departure_day", local_date("departure_ts")).groupBy(*ROUTE, "departure_day").agg(
        F.min(F.struct("price", "observed_ts")).alias("m"), F.count(F.lit(1)).alias("quotes")
    )
    rows = agg.select(
        *ROUTE, "departure_day", F.col("m.price").alias("min_price"), "quotes", F.col("m.observed_ts").alias("first_seen_ts")
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        # Only the groups this batch changed, with their full current values from
        # the streaming state; a replayed batch overwrites its own folder.
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{result}/batch={batch_id:09d}"
        )

    with session_settings(spark, STATE_ON_DISK):
        q2 = _run(rows.writeStream.outputMode("update").foreachBatch(write_updates), f"{checkpoint}/fares",
                  "cheapest_fares", once)
    return q1, q2


def quotes_by_hour(spark: SparkSession, landing: str, result: str, late: str, quarantine: str, checkpoint: str,
                   delay: str = "7 days", once: bool = True):
    """Quotes per hour of observation; an hour closes ``delay`` after its end, and quotes that land later are set aside.

    Whether a quote is late depends only on its own hour and on when its file landed, so no hour needs running
    state, open or closed: each batch writes what it adds to its hours (see :func:`read_quotes_by_hour`), its late
    quotes to ``late`` and rejected lines to ``quarantine``, and a replayed batch replaces its own folders.
    """
    ing = ingest_stream(spark, landing, "fare_lines")
    hour = F.timestamp_seconds(F.floor(F.unix_micros("observed_ts") / 3_600_000_000) * 3600)
    closes = F.col("hour_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {delay}")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("hour_start", hour)
        late_one = F.col("file_mtime") > closes
        # Most quotes are in time and only counted; whole rows are held of the others alone.
        aside = F.when(F.col("_error").isNotNull() | late_one, F.struct(*batch.columns))
        held = batch.select("hour_start", late_one.alias("late"), aside.alias("aside")).persist()
        part = f"batch={batch_id:09d}"
        set_aside = held.where("aside IS NOT NULL").select("aside.*")
        accepted(set_aside).write.mode("overwrite").parquet(f"{late}/{part}")
        rejected(set_aside, "fare_lines").write.mode("overwrite").parquet(f"{quarantine}/{part}")
        held.where("aside._error IS NULL").groupBy("hour_start").agg(
            F.count_if(~F.col("late")).alias("quotes"), F.count_if("late").alias("late_quotes"),
        ).write.mode("overwrite").parquet(f"{result}/{part}")
        held.unpersist()

    return _run(ing.writeStream.foreachBatch(write), checkpoint, "quotes_by_hour", once)


def read_quotes_by_hour(spark: SparkSession, result: str) -> DataFrame:
    """``hour_start, quotes, late_quotes`` as of the last finished batch."""
    return spark.read.parquet(result).groupBy("hour_start").agg(
        F.sum("quotes").alias("quotes"), F.sum("late_quotes").alias("late_quotes"))


FARE_KEY = [*ROUTE, "departure_day"]


def read_cheapest_fares(spark: SparkSession, result: str) -> DataFrame:
    """Current lowest fares: for each route and day, the row of the latest batch that updated it.

    Each batch wrote only the groups it changed, so writing costs what changed and
    the current table is one aggregate over the batch folders; :func:`compact_updates`
    folds them into one folder when they become many.
    """
    updates = spark.read.parquet(result)
    payload = [c for c in updates.columns if c not in FARE_KEY and c not in ("_batch", "batch")]
    g = updates.groupBy(*FARE_KEY).agg(F.max(F.struct("_batch", *payload)).alias("w"))
    return g.select(*FARE_KEY, *[F.col(f"w.{c}").alias(c) for c in payload])


def compact_updates(spark: SparkSession, result: str, target: str) -> DataFrame:
    """Write the current fares as one table at ``target`` (a new folder) and return it."""
    read_cheapest_fares(spark, result).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def read_result(spark: SparkSession, result: str) -> DataFrame | None:
    """Current version of a streamed result table (None before the first batch)."""
    cur = read_current(spark, result)
    return cur.drop("_batch") if cur is not None and "_batch" in cur.columns else cur
