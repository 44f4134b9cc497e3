"""Convert between JSON logs and the events table schema. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from chainlog.functions import strict_json, topics, words
from chainlog.operators.groups import derive_columns, derive_column_once
from chainlog.schemas import LOG_COLUMNS, REQUIRED_COLUMNS, WIRE_FIELDS

MESSAGE_TEXT = "try_validate_utf8(CAST(msg_value AS STRING))"
IS_VALID = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)

# These fields are not stored, but indicate whether a reorg removed a log and from which block.
_REORG_FIELDS = {"blockHash": "STRING", "removed": "BOOLEAN"}


def parse_logs(df: DataFrame, json_expr: str) -> DataFrame:
    """Parse a JSON string expression and add the log columns, ``block_hash``, ``removed`` and ``is_object``.

    No rows are dropped: input that is not a JSON object is treated as an empty object.
    """
    parsed = derive_column_once(
        df,
        "_log",
        strict_json.parse_exact_object(json_expr, WIRE_FIELDS | _REORG_FIELDS),
    )
    return derive_columns(
        parsed,
        contract_address="_log.address",
        block_number=words.parse_quantity("_log.blockNumber"),
        transaction_hash="_log.transactionHash",
        log_index=f"coalesce({words.parse_quantity('_log.logIndex', 'INT')}, 0)",
        event_signature=topics.signature("_log.topics"),
        topics=topics.join("_log.topics"),
        topic_array="_log.topics",
        raw_data="_log.data",
        block_hash="_log.blockHash",
        removed="_log.removed IS TRUE",
        is_object="_log IS NOT NULL",
    ).drop("_log")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode topic message payloads as UTF-8 and parse them with ``parse_logs``."""
    return parse_logs(derive_columns(messages, _text=MESSAGE_TEXT), "_text").drop(
        "_text"
    )


def parse_valid_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and keep those with a contract address, block number and transaction hash."""
    return parse_messages(messages).where(IS_VALID).drop("msg_value")


def normalize(messages: DataFrame) -> DataFrame:
    """Parse all messages into the events table columns, setting ``ingested_at`` to the batch timestamp."""
    ingested_at_expr = "current_timestamp() AS ingested_at"
    return parse_messages(messages).selectExpr(
        "msg_partition", "msg_offset", *LOG_COLUMNS, ingested_at_expr
    )


def serialize(events: DataFrame) -> DataFrame:
    """Serialize events to JSON in ``msg_value``, dropping those with a negative (unencodable) block number or log index."""
    log_struct = f"""named_struct(
        'address', contract_address,
        'blockNumber', {words.to_quantity("block_number")},
        'transactionHash', transaction_hash,
        'logIndex', {words.to_quantity("log_index")},
        'topics', {topics.split("topics")},
        'data', raw_data)"""
    publishable = events.where("block_number >= 0 AND log_index >= 0")
    return derive_columns(
        publishable,
        msg_value=f"to_json({log_struct}, map('ignoreNullFields', 'false'))",
    )
