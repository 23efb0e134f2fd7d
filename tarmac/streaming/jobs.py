"""Streaming jobs over file sources.

Each job reads new files of one table as they land (any order), keeps its
state in the checkpoint folder, and publishes a table; stopping and
restarting from the same checkpoint continues without loss or double
counting. ``trigger`` defaults to processing everything available and
stopping, which is also how a scheduled run catches up.

Copies of a row are told by their key, which stays in the state store from its first
row on. There is no time limit on this: a copy may arrive months later. The store keeps
keys on the executors' disks and writes only each batch's changes to the checkpoint, so
a batch costs the same however many rows came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators import flights as FL
from tarmac.operators import reports as R
from tarmac.plans import assessment as A
from tarmac.streaming.sinks import overwrite_snapshot, write_batch


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a table: ``path`` names a file, a folder of part files, or either yet to come."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path.rstrip('/')}*")  # the plain path of a single file is refused


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start(df: DataFrame, checkpoint: str, handler, mode: str, name: str,
           trigger: dict | None) -> StreamingQuery:
    """Start a query; it keeps the settings that hold at this moment."""
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_SETTINGS}
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    try:
        for key, value in STATE_SETTINGS.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def latest_reports_stream(payloads: DataFrame, out_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest report per station as payloads arrive.

    The aggregation state is one row per station (``max_by`` on observation
    time, then payload id), so a late report never replaces a newer one and
    repeats change nothing. Each batch publishes the complete, bounded
    per-station table.
    """
    latest = R.latest_reports(R.parse_reports(payloads))
    return _start(latest, checkpoint, lambda df, _id: overwrite_snapshot(df, out_path),
                  "complete", "latest_station_reports", trigger)


def report_risk_stream(payloads: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Score each arriving payload once, appending to ``out_path``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = R.report_risk(R.parse_metar_payloads(batch)).select(
            "payload_id", "station", "available", "points", "level", "drivers")
        write_batch(scored, batch_id, out_path)
    return _start(payloads.dropDuplicates(["payload_id"]), checkpoint, handle, "append", "report_risk_stream", trigger)


def flight_evidence_stream(flights: DataFrame, out_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running carrier-airport-month totals as state; publish evidence per batch.

    The state is bounded by the code domain (carriers x airports x 12);
    coarser grains are rolled up from it when publishing.
    """
    cam = FL.flight_measures(flights).groupBy("carrier", "airport", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.sum(c).alias(n) for c, n in zip(FL.COUNT_MEASURES,
                                             ("completed", "delayed", "cancelled", "diverted"))],
        *[F.sum(m).alias(m) for m in FL.MINUTE_MEASURES])

    def publish(batch: DataFrame, _id: int) -> None:
        overwrite_snapshot(FL.flight_evidence(FL.roll_up_totals(batch)), out_path)
    return _start(cam, checkpoint, publish, "complete", "flight_evidence_stream", trigger)


def assess_stream(requests: DataFrame, evidence: A.Evidence, model, log_path: str,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Assess arriving requests and log each accepted request exactly once.

    The first copy of a request id stands for it; retries, late copies and files
    delivered again find its id in the state. Rejected requests are not logged.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the plan reads it twice, but its state may be advanced only once
        try:
            write_batch(A.to_log_rows(A.assess_risk(batch, evidence, model)), batch_id, log_path)
        finally:
            batch.unpersist()
    return _start(requests.dropDuplicates(["request_id"]), checkpoint, handle, "append", "assess_request_stream", trigger)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
