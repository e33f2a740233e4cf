"""Monitor ETL runs from a stream of their start and end events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.joins import lookup_join_stored
from salesmart.schemas import BIGINT, RUNNING, TEXT, TIMESTAMP, schema
from salesmart.session import materialize
from salesmart.sources.parquet_table import ParquetTable
from salesmart.streaming.runner import StreamConfig

_START_EVENT_SCHEMA = schema(event_id=BIGINT, run_id=TEXT, event_time=TIMESTAMP)
_END_EVENT_SCHEMA = schema(
    event_time=TIMESTAMP, event_id=BIGINT, status=TEXT, rows_loaded=BIGINT
)
_RUN_STATE_SCHEMA = schema(
    run_id=TEXT,
    attempts=BIGINT,
    started_at=TIMESTAMP,
    last_end=_END_EVENT_SCHEMA,
    last_event_at=TIMESTAMP,
    last_batch=TEXT,
)


class RunMonitor:
    """A table of run states under one root folder. Each micro-batch is merged into the states of its runs.

    An end event that arrives before its start event is held in the state. Start event IDs are also stored for
    deduplication, so that each attempt is counted once no matter how late a duplicate arrives.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._starts = ParquetTable(
            spark, f"{root}/starts", _START_EVENT_SCHEMA, "event_time", "event_id"
        )
        self._states = ParquetTable(
            spark, f"{root}/states", _RUN_STATE_SCHEMA, "last_event_at", "run_id"
        )

    def follow(self, events: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a streaming query that updates the run states from `events`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._fold_in(batch_df, f"{config.checkpoint}#{batch_id}")

        return config.start(
            events.filter("event_type IN ('start', 'end')"),
            process_batch,
            compacting=[self._states],
        )

    def status(self, timeout: timedelta = timedelta(hours=1)) -> DataFrame:
        """Return the status of each started run. A run is `overdue` if it has no end event after `timeout`.

        Elapsed time uses the latest event time across all runs, not the wall clock, so replays are deterministic.
        """
        states = self._states.read()
        max_event_time = states.agg(F.max("last_event_at")).scalar()
        cutoff = max_event_time - make_dt_interval(secs=lit(timeout.total_seconds()))
        return states.filter("attempts > 0").select(
            "run_id",
            "attempts",
            "started_at",
            col("last_end.event_time").alias("finished_at"),
            expr(f"if(last_end IS NULL, '{RUNNING}', last_end.status) AS status"),
            "last_end.rows_loaded",
            (isnull("last_end") & (col("started_at") < cutoff)).alias("overdue"),
        )

    def _fold_in(self, events: DataFrame, batch_key: str) -> None:
        """Merge events into the run states. Each state records its last batch so a replay cannot double-count attempts."""
        starts = (
            events.filter("event_type = 'start'")
            .select(*_START_EVENT_SCHEMA.names)
            .distinct()
        )
        seen_starts = self._starts.read().selectExpr("event_id", "true AS seen")
        new_starts = materialize(
            lookup_join_stored(starts, seen_starts, "event_id").filter("seen IS NULL")
        )
        ends = events.filter("event_type = 'end'").select(
            "run_id", "event_time", struct(*_END_EVENT_SCHEMA.names).alias("end")
        )

        run_events = new_starts.unionByName(ends, allowMissingColumns=True)
        updates = run_events.groupBy("run_id").agg(
            expr("count_if(end IS NULL) AS attempts"),
            expr("min(if(end IS NULL, event_time, NULL)) AS started_at"),
            expr("max(end) AS last_end"),
            expr("max(event_time) AS last_event_at"),
        )
        merged = lookup_join_stored(
            updates,
            self._states.read().selectExpr("run_id", "struct(*) AS old"),
            "run_id",
        ).selectExpr(
            "run_id",
            "old",
            "attempts",
            "least(old.started_at, started_at) AS started_at",
            "greatest(old.last_end, last_end) AS last_end",
            "greatest(old.last_event_at, last_event_at) AS last_event_at",
        )
        new_attempts = when(col("old.last_batch") == batch_key, 0).otherwise(
            col("attempts")
        )
        states = merged.withColumns(
            {
                "attempts": zeroifnull("old.attempts") + new_attempts,
                "last_batch": lit(batch_key),
            }
        )
        self._states.upsert(states, is_stored=isnotnull("old"))
        self._starts.append(new_starts)
