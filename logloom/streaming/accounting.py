"""Streaming jobs for accounting events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas, storage
from logloom.counters import Counters
from logloom.functions.times import HOUR, ntz_to_utc_timestamp
from logloom.jobs import Outcome
from logloom.operators import sessions
from logloom.sinks import write_table
from logloom.sinks.loads import read_loads, write_load_partition
from logloom.sources.accounting import normalize_status
from logloom.streaming.runner import StreamConfig

ALERT_COLUMNS = ["session_id", "opened_at", "hostname", "msisdn"]

_CLOCK = "_clock.json"
_BEGINNING_OF_TIME = -(2**63)


def _events(spark: SparkSession, landing_path: str, run: StreamConfig) -> DataFrame:
    return normalize_status(
        run.read_rows(spark, landing_path, schemas.ACCOUNTING_EVENTS)
    )


def stream_sessions(
    spark: SparkSession, landing_path: str, table_path: str, run: StreamConfig
) -> Outcome:
    """Maintain a table of finished sessions from events that may arrive late or out of order.

    A session is inserted once it is finished and updated by any later event. It is deleted if a later STOP lacks the
    duration that its start or end time was derived from.
    """
    events_df = _events(spark, landing_path, run).filter(
        sessions.has_status("START", "STOP")
    )
    stopped_df = sessions.resolve_times(
        sessions.summarize_sessions(events_df).filter(F.col("last_stop").isNotNull())
    )
    return run.upsert(
        stopped_df, ["session_id"], table_path, remove=~sessions.is_finished()
    )


def alert_open_sessions(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    run: StreamConfig,
    patience_hours: int = 24,
) -> Outcome:
    """Append one alert for each session whose STOP does not arrive within ``patience_hours`` of its first START.

    Timeouts use only received_at as event time, so replaying history raises the same alerts as the live stream did. A
    START whose file arrives after its deadline triggers an alert immediately.
    """
    received_at = F.col("received_at")
    # The batch timestamp is recorded in the checkpoint, so it identifies a batch even across retries.
    batch_timestamp = F.current_timestamp()
    is_start = sessions.has_status("START")
    start_event = F.struct(
        received_at.alias("opened_at"), "event_id", "hostname", "msisdn", "batch"
    )
    # Events without a session ID are kept as one extra group, because they also advance event time.
    session_state_df = (
        _events(spark, landing_path, run)
        .withColumns(
            {
                "received_at": ntz_to_utc_timestamp("received_at"),
                "batch": batch_timestamp,
            }
        )
        .groupBy(
            F.when(sessions.has_session_id(), F.col("session_id")).alias("session_id")
        )
        .agg(
            F.min(F.when(is_start, start_event)).alias("opening"),
            F.min(F.when(is_start, F.col("batch"))).alias("first_batch"),
            F.min(
                F.when(sessions.has_status("STOP"), F.unix_micros(received_at))
            ).alias("first_stop"),
            F.max(F.unix_micros(received_at)).alias("last_heard"),
        )
        .select("session_id", "opening.*", "first_batch", "first_stop", "last_heard")
        .withColumn(
            "was_alerted",
            F.when(F.col("first_batch") == batch_timestamp, False).when(
                F.col("batch") != batch_timestamp, True
            ),
        )
        .withColumn("batch", F.unix_micros(batch_timestamp))
        .drop("first_batch")
        .withColumn(
            "deadline", F.unix_micros("opened_at") + patience_hours * HOUR * 1_000_000
        )
    )
    write_alerts = partial(
        _write_overdue_alerts,
        table_path=table_path,
        waiting_path=f"{run.checkpoint_path}/waiting",
    )
    run.write(
        spark,
        session_state_df.writeStream.outputMode("update").foreachBatch(write_alerts),
        table_path,
    )
    return Outcome(
        read_loads(spark, table_path, session_state_df.select(*ALERT_COLUMNS).schema)
    )


def _write_overdue_alerts(
    changed: DataFrame, batch_id: int, table_path: str, waiting_path: str
) -> None:
    """Write alerts for sessions whose deadline is behind the watermark with no timely STOP, unless already alerted.

    A session with no new events never appears in ``changed``. Pending sessions, about one timeout period's worth, are
    therefore carried over from batch to batch along with the watermark (the latest event time seen). Batches alternate
    between two directories, so a retried batch finds the previous batch's state intact.

    Whether an overdue session ``was_alerted`` normally follows from the state: it was not if it opened in this batch
    or was still pending; otherwise it was alerted in the batch in which it left the pending set. Stored alerts are
    read in only two cases: when an earlier START arrives out of order for a session that is no longer pending, since
    the earlier deadline may make a previously timely STOP late, and when the system clock has been set back, so that
    batch timestamps no longer increase.
    """
    spark = changed.sparkSession
    previous_path, current_path = (
        f"{waiting_path}/{number % 2}" for number in (batch_id - 1, batch_id)
    )
    sessions_df, previous_watermarks = changed, dict.fromkeys(
        ["micros", "batch"], _BEGINNING_OF_TIME
    )
    if batch_id > 0:
        previous_watermarks = storage.read_settings(spark, f"{previous_path}/{_CLOCK}")
        pending_df = (
            spark.read.schema(changed.schema)
            .parquet(previous_path)
            .filter(F.col("deadline") >= previous_watermarks["micros"])
        )
        sessions_df = _merge_session_updates(pending_df, changed)

    deadline = F.col("deadline")
    lacks_timely_stop = F.col("session_id").isNotNull() & F.coalesce(
        F.col("first_stop") > deadline, F.lit(True)
    )
    ambiguous_count = F.count_if(
        lacks_timely_stop & deadline.isNotNull() & F.col("was_alerted").isNull()
    )
    counters = Counters(
        sessions=F.count("*"),
        micros=F.max("last_heard"),
        batch=F.max("batch"),
        in_doubt=ambiguous_count,
    )
    pending_df = write_table(
        counters.watch(sessions_df).filter(lacks_timely_stop & deadline.isNotNull()),
        current_path,
        replace=True,
    )
    metrics = counters.read()
    watermarks = (
        {name: max(value, metrics[name]) for name, value in previous_watermarks.items()}
        if metrics["sessions"]
        else previous_watermarks
    )
    storage.write_settings(spark, f"{current_path}/{_CLOCK}", watermarks)
    overdue_df = pending_df.filter(deadline < watermarks["micros"])
    load_id = f"batch-{batch_id}"
    if metrics["in_doubt"] or (
        metrics["sessions"] and metrics["batch"] <= previous_watermarks["batch"]
    ):
        existing_alerts_df = read_loads(
            spark, table_path, overdue_df.select(*ALERT_COLUMNS).schema, without=load_id
        )
        new_alerts_df = overdue_df.join(existing_alerts_df, "session_id", "left_anti")
    else:
        new_alerts_df = overdue_df.filter(~F.col("was_alerted"))
    write_load_partition(new_alerts_df.select(*ALERT_COLUMNS), table_path, load_id)


def _merge_session_updates(pending_df: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the latest row for each pending or changed session. Pending sessions are marked as not yet alerted."""
    combined_df = pending_df.withColumn("is_news", F.lit(False)).union(
        changed.withColumn("is_news", F.lit(True))
    )
    latest_row = F.max_by(F.struct(*changed.columns), "is_news").alias("latest")
    merged_df = combined_df.groupBy("session_id").agg(
        latest_row, F.bool_and("is_news").alias("is_only_news")
    )
    was_alerted = F.col("was_alerted") & F.col("is_only_news")
    return (
        merged_df.select("latest.*", "is_only_news")
        .withColumn("was_alerted", was_alerted)
        .drop("is_only_news")
    )
