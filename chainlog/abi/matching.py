"""Match stored events to their ABI declarations."""

from pyspark.sql import DataFrame

from chainlog.functions import topics, words
from chainlog.operators.decoding import lowercase_columns
from chainlog.operators.groups import (
    derive_columns,
    first_per_key,
    lookup,
    aggregate_by_key,
)

# A signature does not encode which inputs are indexed, so the join key also needs the topic count.
_EVENT_MATCH_KEY = ("signature", "topic_count")


def deduplicate_declarations(abis: DataFrame) -> DataFrame:
    """Keep the declaration with the lowest ``abi_id`` for each signature and topic count."""
    declarations = abis.selectExpr(
        "abi_id",
        "event_name",
        "inputs",
        "lower(event_signature) AS signature",
        "1 + array_size(filter(inputs, input -> input.is_indexed)) AS topic_count",
    )
    return first_per_key(declarations, _EVENT_MATCH_KEY, ["abi_id"])


def join_declarations(
    events: DataFrame, declarations: DataFrame, keep_undecodable: bool = False
) -> DataFrame:
    """Join events to the output of ``deduplicate_declarations``.

    Only matched events with well-formed topics and slot-aligned data get an ``abi_id``. The rest are
    dropped unless ``keep_undecodable`` is set.
    """
    keyed = derive_columns(
        events,
        signature=f"lower({topics.topic_at('topics', 1)})",
        topic_count=topics.count("topics"),
    )
    joined = lookup(
        keyed, declarations, _EVENT_MATCH_KEY, "left" if keep_undecodable else "inner"
    ).drop(*_EVENT_MATCH_KEY)
    topics_valid = words.matches(
        "lower(topics)", f"{words.WORD_PATTERN}(?:,{words.WORD_PATTERN})*+"
    )
    validated = derive_columns(
        joined,
        abi_id=f"if({topics_valid} AND {words.is_slot_aligned('lower(raw_data)')}, abi_id, NULL)",
    )
    return validated if keep_undecodable else validated.where("abi_id IS NOT NULL")


def count_events_by_contract(events: DataFrame, abis: DataFrame) -> DataFrame:
    """Count events per contract, signature and topic count. ``event_name`` is null if no declaration matches."""
    keyed = derive_columns(
        lowercase_columns(events),
        signature="coalesce(event_signature, '')",
        topic_count=topics.count("topics"),
    )
    counts = aggregate_by_key(
        keyed,
        ["contract_address", *_EVENT_MATCH_KEY],
        events="count(*)",
        transactions="count(DISTINCT transaction_hash)",
        first_block="min(block_number)",
        last_block="max(block_number)",
    )
    return lookup(
        counts, deduplicate_declarations(abis), _EVENT_MATCH_KEY, "left"
    ).selectExpr(
        "contract_address",
        "signature AS event_signature",
        "topic_count",
        "event_name",
        "events",
        "transactions",
        "first_block",
        "last_block",
    )
