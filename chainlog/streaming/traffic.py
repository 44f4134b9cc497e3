"""Streaming jobs for topic traffic: windowed counts, sessionization, and deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from chainlog.functions import clock
from chainlog.operators.groups import derive_columns, first_per_key, aggregate_by_key
from chainlog.operators.wire import parse_valid_messages
from chainlog.schemas import ARRIVAL_ORDER, LOG_COLUMNS, LOG_KEY, LOG_SCHEMA
from chainlog.sources.folders import AppendTable, Commit, KeyedTable
from chainlog.streaming.jobs import Batch, StreamJob


class WindowCounts(StreamJob):
    """Counts each contract's messages in tumbling windows of message time.

    Late messages are never dropped, so Spark keeps a small state row per contract and window indefinitely.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, window: str = "10 minutes"):
        super().__init__(f"{folder}/checkpoint")
        self.window = window
        schema = """contract_address STRING, window_start TIMESTAMP, messages BIGINT, retractions BIGINT,
            first_block BIGINT, last_block BIGINT"""
        self.table = KeyedTable(
            spark, f"{folder}/counts", schema, ["contract_address", "window_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        logs = derive_columns(
            parse_valid_messages(stream), contract_address="lower(contract_address)"
        )
        counts = logs.groupBy(
            "contract_address", F.window("msg_time", self.window)
        ).agg(
            count("*").alias("messages"),
            count_if("removed").alias("retractions"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        return derive_columns(counts, window_start="window.start").drop("window")

    def apply(self, batch: Batch) -> None:
        self.table.upsert(batch.rows, batch.label)


class RecentDuplicateFilter(StreamJob):
    """Appends valid messages to a table, dropping duplicates timestamped within ``memory_seconds`` of a written row.

    A watermark would drop late new keys, and one bad timestamp could advance it, so the job has no watermark and no
    state besides its output. Each commit is labelled with its time range, and a batch reads only the commits near
    its own timestamps. Older keys therefore expire regardless of arrival order.
    """

    _MAX_STRETCHES = 1000

    def __init__(self, spark: SparkSession, folder: str, memory_seconds: int = 600):
        super().__init__(f"{folder}/checkpoint")
        self._memory = memory_seconds * clock.MICROS_PER_SECOND
        schema = (
            f"msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, {LOG_SCHEMA}"
        )
        self.table = AppendTable(spark, f"{folder}/logs", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_valid_messages(stream).select(
            "msg_partition", "msg_offset", "msg_time", *LOG_COLUMNS
        )

    def apply(self, batch: Batch) -> None:
        time_ranges = self._stretches(batch.rows)
        label = f"{batch.label}_{time_ranges[0][0]}_{time_ranges[-1][1]}"
        deduplicated = first_per_key(batch.rows, LOG_KEY, ARRIVAL_ORDER).alias("copy")
        existing = self.remembered(time_ranges, without=label).alias("passed")
        same_key = " AND ".join(f"copy.{name} = passed.{name}" for name in LOG_KEY)
        within_window = f"abs(unix_micros(copy.msg_time) - unix_micros(passed.msg_time)) < {self._memory}"
        self.table.append(
            deduplicated.join(
                existing, expr(f"{same_key} AND {within_window}"), "left_anti"
            ),
            label,
        )

    def remembered(
        self, time_ranges: Sequence[tuple[int, int]], without: str | None = None
    ) -> DataFrame:
        """Read the commits within the deduplication window of any of ``time_ranges``, given in epoch microseconds."""

        def is_within_window(commit: Commit) -> bool:
            min_time, max_time = map(int, commit.label.split("_")[-2:])
            return any(
                min_time - self._memory < end and start < max_time + self._memory
                for start, end in time_ranges
            )

        return self.table.read_commits(
            list(filter(is_within_window, self.table.commits(without)))
        )

    def _stretches(self, messages: DataFrame) -> list[tuple[int, int]]:
        """Return the time ranges a batch covers, split so that one outlier timestamp cannot force a full scan."""
        timestamps = messages.selectExpr("unix_micros(msg_time) AS time")
        min_time, max_time = timestamps.selectExpr("min(time)", "max(time)").first()
        if max_time - min_time <= self._memory:
            return [(min_time, max_time)]
        bucket_width = max(
            self._memory, (max_time - min_time) // self._MAX_STRETCHES + 1
        )
        bucketed = derive_columns(
            timestamps, part=f"(time - {min_time}) DIV {bucket_width}"
        )
        bucket_ranges = aggregate_by_key(
            bucketed, ["part"], first="min(time)", last="max(time)"
        )
        return sorted((row.first, row.last) for row in bucket_ranges.collect())


class ContractSessions(StreamJob):
    """Groups each contract's messages into sessions separated by more than ``gap_seconds`` of inactivity.

    Spark's session windows support neither update mode nor arbitrarily late data, so the output table serves
    as the state: each batch is merged with the stored sessions that it could extend or bridge.
    """

    _KEY = ("contract_address", "session_start")
    _TOTALS = {
        "last_time": "max(last_time)",
        "messages": "sum(messages)",
        "first_block": "min(first_block)",
        "last_block": "max(last_block)",
    }

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 300):
        super().__init__(f"{folder}/checkpoint")
        self.gap_seconds = gap_seconds
        schema = """contract_address STRING, session_start TIMESTAMP, last_time TIMESTAMP, messages BIGINT,
            first_block BIGINT, last_block BIGINT"""
        self.table = KeyedTable(spark, f"{folder}/sessions", schema, self._KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = (
            "lower(contract_address) AS contract_address",
            "msg_time",
            "block_number",
        )
        return parse_valid_messages(stream).selectExpr(*columns)

    def apply(self, batch: Batch) -> None:
        gap_micros = self.gap_seconds * clock.MICROS_PER_SECOND
        min_time = batch.rows.selectExpr("min(unix_micros(msg_time))").first()[0]
        is_merge_candidate = f"last_time >= timestamp_micros({min_time - gap_micros})"
        stored_sessions = derive_columns(
            self.table.read(
                batch.label, lambda versions: versions.where(is_merge_candidate)
            ),
            is_stored="true",
        )
        partial_sessions = derive_columns(
            self._bursts(batch.rows), is_stored="false"
        ).unionByName(stored_sessions)

        window_prefix = "PARTITION BY contract_address ORDER BY session_start, is_stored ROWS BETWEEN UNBOUNDED PRECEDING"
        idle_time_expr = f"unix_micros(session_start) - max(unix_micros(last_time)) OVER ({window_prefix} AND 1 PRECEDING)"
        with_boundaries = derive_columns(
            partial_sessions,
            opens=f"if({idle_time_expr} <= {gap_micros}, NULL, session_start)",
        )
        with_merged_start = derive_columns(
            with_boundaries,
            merged_start=f"max(opens) OVER ({window_prefix} AND CURRENT ROW)",
        )
        # A stored session also emits a zero-count row at its own start, a tombstone if it was merged into another.
        contributions_expr = """inline(slice(array(
            struct(merged_start AS session_start, messages), struct(session_start, 0L AS messages)
        ), 1, if(is_stored, 2, 1)))"""
        contributions = with_merged_start.selectExpr(
            "contract_address",
            "last_time",
            "first_block",
            "last_block",
            "is_stored",
            contributions_expr,
        )
        sessions = aggregate_by_key(
            contributions,
            self._KEY,
            **self._TOTALS,
            unchanged="bool_and(is_stored) AND sum(messages) > 0",
        )
        self.table.upsert(
            sessions.where("NOT unchanged").drop("unchanged"),
            batch.label,
            delete_where="messages = 0",
        )

    def _bursts(self, messages: DataFrame) -> DataFrame:
        """Pre-aggregate messages into gap-sized buckets, each within one session, so hot contracts yield few rows."""
        return aggregate_by_key(
            derive_columns(
                messages, period=clock.period_start("msg_time", self.gap_seconds)
            ),
            ["contract_address", "period"],
            session_start="min(msg_time)",
            last_time="max(msg_time)",
            messages="count(*)",
            first_block="min(block_number)",
            last_block="max(block_number)",
        ).drop("period")
