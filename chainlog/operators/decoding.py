"""Decode stored events into typed views for the event types used in analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainlog.functions import clock, exact, topics, words
from chainlog.functions.expressions import byte_range, struct
from chainlog.operators.groups import derive_columns
from chainlog.protocol import SWAPPED, TRANSFER, ZERO_ADDRESS
from chainlog.schemas import CHAIN_ORDER

# A stored event's position on the chain, as a sortable struct.
CHAIN_POSITION = struct(CHAIN_ORDER)
ZERO_SLOT = "0" * words.WORD_DIGITS

_TEXT_COLUMNS = (
    "contract_address",
    "transaction_hash",
    "event_signature",
    "topics",
    "raw_data",
)
_TOPIC_WIDTH = len("0x,") + words.WORD_DIGITS


def decode_as_transfers(events: DataFrame) -> DataFrame:
    """Add ``from_address``, ``to_address`` and ``amount`` to every event, regardless of its signature."""
    return derive_columns(
        events,
        from_address=words.decode_address_topic(topics.topic_at("topics", 2)),
        to_address=words.decode_address_topic(topics.topic_at("topics", 3)),
        amount=words.decode_uint256("raw_data"),
    )


def lowercase_columns(
    events: DataFrame, columns: Sequence[str] = _TEXT_COLUMNS
) -> DataFrame:
    """Lowercase the given columns, since hex strings are case-insensitive."""
    return derive_columns(
        events, **{name: f"lower({name})" for name in events.columns if name in columns}
    )


def filter_well_formed(
    events: DataFrame, *signatures: str, topic_count: int, slots: int | None = None
) -> DataFrame:
    """Return lowercased events that match one of the signatures and the exact topic and data slot counts."""
    length_filtered = events.where(
        f"octet_length(topics) = {topic_count * _TOPIC_WIDTH - 1}"
    )
    return lowercase_columns(length_filtered).where(
        _well_formed_condition(signatures, topic_count, slots)
    )


def _well_formed_condition(
    signatures: Sequence[str], topic_count: int, slots: int | None
) -> str:
    condition = words.matches(
        "topics",
        f"(?:{'|'.join(signatures)})" + f",{words.WORD_PATTERN}" * (topic_count - 1),
    )
    if slots is not None:
        condition += " AND " + words.matches(
            "raw_data", f"0x[0-9a-f]{{{slots * words.WORD_DIGITS}}}"
        )
    return condition


def topic_digits(position: int) -> str:
    """Return SQL for the 64 hex digits of a well-formed event's topic at a 1-based position."""
    return byte_range("topics", (position - 1) * _TOPIC_WIDTH + 3, words.WORD_DIGITS)


def topic_address(position: int) -> str:
    """Return SQL for the address in a well-formed event's topic at a 1-based position."""
    return f"'0x' || {byte_range('topics', position * _TOPIC_WIDTH - 40, 40)}"


_TRANSFER_FIELDS = {
    "token": "contract_address",
    "sender": topic_address(2),
    "recipient": topic_address(3),
    "amount": words.unsigned(byte_range("raw_data", 3, words.WORD_DIGITS)),
}


def transfers(events: DataFrame) -> DataFrame:
    """Decode fungible token transfers: ``token``, ``sender``, ``recipient``, ``amount``, ``has_value`` and ``block_day``.

    The raw payload columns are dropped and the rest pass through; Spark prunes any that a job does not use.
    """
    return derive_columns(
        filter_well_formed(events, TRANSFER, topic_count=3, slots=1),
        **_TRANSFER_FIELDS,
        has_value=f"raw_data != '0x{ZERO_SLOT}'",
        block_day=clock.block_day(),
    ).drop("contract_address", "event_signature", "topics", "raw_data")


def with_transfer(logs: DataFrame) -> DataFrame:
    """Add a ``transfer`` struct to every log, null for non-transfers. Key columns keep their original case."""
    normalized = lowercase_columns(logs, ["contract_address", "topics", "raw_data"])
    fields = struct(f"{value} AS {name}" for name, value in _TRANSFER_FIELDS.items())
    return derive_columns(
        normalized,
        transfer=f"if({_well_formed_condition([TRANSFER], topic_count=3, slots=1)}, {fields}, NULL)",
    )


def filter_wallet_transfers(transfers_df: DataFrame) -> DataFrame:
    """Keep wallet-to-wallet transfers, excluding mints, burns and self-transfers."""
    return transfers_df.where(
        f"sender != recipient AND '{ZERO_ADDRESS}' NOT IN (sender, recipient)"
    )


def payments(transfers_df: DataFrame) -> DataFrame:
    """Return wallet-to-wallet transfers with a nonzero amount."""
    return filter_wallet_transfers(transfers_df).where("has_value")


def explode_legs(transfers_df: DataFrame) -> DataFrame:
    """Explode each transfer into two legs with ``address``, ``counterparty``, ``incoming`` and the signed ``change``."""
    legs_expr = """inline(array(
        struct(sender AS address, recipient AS counterparty, false AS incoming),
        struct(recipient AS address, sender AS counterparty, true AS incoming)))"""
    legs = transfers_df.selectExpr("*", legs_expr).drop("sender", "recipient")
    return derive_columns(
        legs, change=f"if(incoming, amount, {exact.negate('amount')})"
    )


def explode_wallet_legs(transfers_df: DataFrame) -> DataFrame:
    """Apply ``explode_legs`` and drop the legs of the zero address, which represents mints and burns."""
    return explode_legs(transfers_df).where(f"address != '{ZERO_ADDRESS}'")


def swaps(events: DataFrame) -> DataFrame:
    """Decode pool swaps whose ``base`` and ``quote`` amounts are nonzero and have opposite signs."""
    base = words.slot("raw_data", 0)
    quote = words.slot("raw_data", 1)
    has_opposite_signs = f"({base} >= '8') != ({quote} >= '8') AND '{ZERO_SLOT}' NOT IN ({base}, {quote})"
    return (
        filter_well_formed(events, SWAPPED, topic_count=2, slots=2)
        .where(has_opposite_signs)
        .selectExpr(
            *CHAIN_ORDER,
            "transaction_hash",
            "contract_address AS pool",
            f"{topic_address(2)} AS trader",
            f"{words.decode_int256(base)} AS base",
            f"{words.decode_int256(quote)} AS quote",
        )
    )
