"""Time bucketing by block number and by timestamp, independent of the session time zone."""

from chainlog.functions.expressions import floor_div
from chainlog.protocol import BLOCKS_PER_DAY, BLOCKS_PER_HOUR

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def block_day(block: str = "block_number") -> str:
    """Derive a day index from the block number, since stored logs have no event time."""
    return floor_div(block, BLOCKS_PER_DAY)


def block_hour(block: str = "block_number") -> str:
    """Derive an hour index from the block number."""
    return floor_div(block, BLOCKS_PER_HOUR)


def period_start(timestamp: str, seconds: int) -> str:
    """Truncate the timestamp to the start of its epoch-aligned period of the given length."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {seconds * MICROS_PER_SECOND}))"


def utc_date(timestamp: str) -> str:
    """Return the timestamp's date in UTC."""
    epoch_days = floor_div(
        f"unix_micros({timestamp})", SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return f"date_from_unix_date(CAST({epoch_days} AS INT))"
