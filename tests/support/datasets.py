"""Helpers for reading and writing Parquet test datasets and creating DataFrames from Python rows."""

from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
_ABI_INPUT_TYPE = pa.struct(
    {"param_name": _TEXT, "param_type": _TEXT, "is_indexed": pa.bool_()}
)

SCHEMAS = {
    "raw_events": {
        "id": _LONG,
        "contract_address": _TEXT,
        "block_number": _LONG,
        "transaction_hash": _TEXT,
        "log_index": _INT,
        "event_signature": _TEXT,
        "topics": _TEXT,
        "raw_data": _TEXT,
        "ingested_at": _TIME,
    },
    "topic_messages": {
        "msg_offset": _LONG,
        "msg_partition": _INT,
        "msg_topic": _TEXT,
        "msg_value": pa.binary(),
        "msg_time": _TIME,
    },
    "subscription_frames": {
        "connection_id": _LONG,
        "frame_no": _LONG,
        "subscriber_id": _LONG,
        "received_at": _TIME,
        "frame": _TEXT,
    },
    "webhook_bodies": {"request_id": _LONG, "received_at": _TIME, "body": _TEXT},
    "wallet_labels": {
        "wallet_address": _TEXT,
        "wallet_label": _TEXT,
        "reporter": _TEXT,
    },
    "known_contracts": {
        "entry_id": _LONG,
        "contract_address": _TEXT,
        "contract_kind": _TEXT,
        "symbol": _TEXT,
        "decimals": _INT,
        "base_token": _TEXT,
        "quote_token": _TEXT,
    },
    "event_abis": {
        "abi_id": _LONG,
        "event_signature": _TEXT,
        "event_name": _TEXT,
        "inputs": pa.list_(_ABI_INPUT_TYPE),
    },
    "log_filters": {
        "filter_id": _LONG,
        "filter_name": _TEXT,
        "addresses": pa.list_(_TEXT),
        "topics": pa.list_(pa.list_(_TEXT)),
    },
}


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def create_table_df(spark, table_name, rows):
    """Create a DataFrame from row dictionaries using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


@cache
def _read(path):
    return [SimpleNamespace(**row) for row in pq.read_table(path).to_pylist()]


class Dataset:
    """A directory of Parquet tables, each exposed as an attribute holding a list of rows."""

    def __init__(self, folder):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder, **tables):
        """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
        Path(folder).mkdir(exist_ok=True)
        for table_name in SCHEMAS:
            pq.write_table(
                _to_arrow_table(table_name, tables.get(table_name, [])),
                f"{folder}/{table_name}.parquet",
            )
        return cls(folder)

    def __getattr__(self, table_name):
        if table_name not in SCHEMAS:
            raise AttributeError(table_name)
        return _read(f"{self.folder}/{table_name}.parquet")
