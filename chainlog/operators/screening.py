"""A blocked Bloom filter on log keys, stored as a table of 64-bit cells and used to reduce shuffle in joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.schemas import LOG_KEY

KEYS_PER_CELL = 4

# Caps the broadcast at tens of megabytes.
MAX_BROADCAST_CELLS = 2_000_000

_BITS_PER_KEY = 6


def with_bloom_bits(logs: DataFrame, num_cells: int) -> DataFrame:
    """Add each key's ``cell`` index and ``pattern`` bitmask, computed from two independent hashes."""
    key_cols = ", ".join(LOG_KEY)
    bit_positions = (
        f"CAST(shiftright(xxhash64('bits', {key_cols}), {6 * bit}) & 63 AS INT)"
        for bit in range(_BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    return derive_columns(
        logs, cell=f"pmod(xxhash64({key_cols}), {num_cells})", pattern=bitmask
    )


def split_by_bloom_filter(
    logs: DataFrame, batch: DataFrame, batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split logs into possible matches and definite non-matches for the batch's keys, without shuffling the logs.

    ``batch_size`` sizes the filter. Exceeding the maximum filter size only raises the false positive rate.
    """
    num_cells = min(batch_size // KEYS_PER_CELL + 1, MAX_BROADCAST_CELLS)
    bloom_filter = aggregate_by_key(
        with_bloom_bits(batch, num_cells), ["cell"], bits="bit_or(pattern)"
    )
    probed = with_bloom_bits(logs, num_cells).join(
        broadcast(bloom_filter), "cell", "left"
    )
    might_match = expr("(bits & pattern) <=> pattern")
    return probed.where(might_match).select(*logs.columns), probed.where(
        ~might_match
    ).select(*logs.columns)


def bloom_join(
    logs: DataFrame, batch: DataFrame, batch_size: int, how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``left_anti`` join on the log key, shuffling only logs that might match."""
    candidates, unmatched = split_by_bloom_filter(logs, batch, batch_size)
    joined = candidates.join(batch, list(LOG_KEY), how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
