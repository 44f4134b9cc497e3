"""Schemas shared by the sources, the loader and the analytics."""

# Column names and data types of the events table, in column order.
EVENT_TYPES = {
    "id": "BIGINT",
    "contract_address": "STRING",
    "block_number": "BIGINT",
    "transaction_hash": "STRING",
    "log_index": "INT",
    "event_signature": "STRING",
    "topics": "STRING",
    "raw_data": "STRING",
    "ingested_at": "TIMESTAMP",
}
EVENT_COLUMNS = tuple(EVENT_TYPES)
EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_TYPES.items()
)

# Event columns that come from the log; the ID and ingestion timestamp are generated on insert.
LOG_COLUMNS = tuple(name for name in EVENT_COLUMNS if name not in ("id", "ingested_at"))
LOG_SCHEMA = ", ".join(f"{name} {EVENT_TYPES[name]}" for name in LOG_COLUMNS)

# A log missing any of these columns cannot be stored. An unparseable log index defaults to 0.
REQUIRED_COLUMNS = ("contract_address", "block_number", "transaction_hash")

LOG_KEY = ("transaction_hash", "log_index")
CHAIN_ORDER = ("block_number", "log_index", "id")
ARRIVAL_ORDER = ("msg_time", "msg_partition", "msg_offset")

# The stored fields of a JSON-RPC log object and the data types they are parsed as.
WIRE_FIELDS = {
    "address": "STRING",
    "blockNumber": "STRING",
    "transactionHash": "STRING",
    "logIndex": "STRING",
    "topics": "ARRAY<STRING>",
    "data": "STRING",
}

MESSAGE_SCHEMA = "msg_topic STRING, msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, msg_value BINARY"
FRAME_SCHEMA = "connection_id BIGINT, frame_no BIGINT, subscriber_id BIGINT, received_at TIMESTAMP, frame STRING"
BODY_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, body STRING"
