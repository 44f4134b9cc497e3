"""NFT ownership and multi-token transfers."""

from pyspark.sql import DataFrame

from chainlog.functions import slots, words
from chainlog.functions.expressions import struct
from chainlog.operators.decoding import topic_address, topic_digits, filter_well_formed
from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.protocol import MOVED_MANY, MOVED_ONE, TRANSFER, ZERO_ADDRESS
from chainlog.schemas import CHAIN_ORDER


def get_current_owners(events: DataFrame) -> DataFrame:
    """Return the latest recipient of each unburned NFT. NFT transfers carry the token id in a fourth topic."""
    nft_transfers = derive_columns(
        filter_well_formed(events, TRANSFER, topic_count=4),
        word=topic_digits(4),
        recipient=topic_address(3),
    )
    tokens = aggregate_by_key(
        nft_transfers,
        ["contract_address", "word"],
        latest=f"max({struct([*CHAIN_ORDER, 'recipient'])})",
        moves="count(*)",
    )
    return tokens.where(f"latest.recipient != '{ZERO_ADDRESS}'").selectExpr(
        "contract_address",
        f"{words.unsigned('word')} AS token_id",
        "latest.recipient AS owner_address",
        "latest.block_number AS since_block",
        "moves",
    )


def extract_multi_token_transfers(events: DataFrame) -> DataFrame:
    """Explode single and batch multi-token transfers to one row per token id, dropping batches with malformed arrays."""
    logs = filter_well_formed(events, MOVED_ONE, MOVED_MANY, topic_count=3)
    valid_logs = logs.where(
        f"{words.is_slot_aligned('raw_data')} AND {words.slot('raw_data', 1)} != ''"
    )
    parsed_logs = derive_columns(
        valid_logs, ids=_read_slot_values(0), amounts=_read_slot_values(1)
    )
    entries = parsed_logs.selectExpr(
        "id",
        "contract_address",
        f"{topic_address(2)} AS sender",
        f"{topic_address(3)} AS recipient",
        "posexplode(if(array_size(ids) = array_size(amounts), arrays_zip(ids, amounts), NULL)) AS (place, entry)",
    )
    return entries.selectExpr(
        "id",
        "place + 1 AS entry_no",
        "contract_address",
        "sender",
        "recipient",
        f"{words.unsigned('entry.ids')} AS token_id",
        f"{words.unsigned('entry.amounts')} AS amount",
    )


def _read_slot_values(index: int) -> str:
    """Build SQL for an array of words: the slot itself for a single transfer, or the array it points to for a batch."""
    word = words.slot("raw_data", index)
    batch_words = slots.chunks(
        slots.read_length_prefixed(
            slots.slice_from_offset("substr(raw_data, 3)", word), slots.SLOT_BYTES
        )
    )
    return f"if(startswith(topics, '{MOVED_ONE}'), array({word}), {batch_words})"
