"""Readers for the input tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.schemas import BODY_SCHEMA, EVENT_SCHEMA, FRAME_SCHEMA, MESSAGE_SCHEMA

TABLE_SCHEMAS = {
    "raw_events": EVENT_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "subscription_frames": FRAME_SCHEMA,
    "webhook_bodies": BODY_SCHEMA,
    "wallet_labels": "wallet_address STRING, wallet_label STRING, reporter STRING",
    "known_contracts": """entry_id BIGINT, contract_address STRING, contract_kind STRING, symbol STRING,
        decimals INT, base_token STRING, quote_token STRING""",
    "event_abis": """abi_id BIGINT, event_signature STRING, event_name STRING,
        inputs ARRAY<STRUCT<param_name: STRING, param_type: STRING, is_indexed: BOOLEAN>>""",
    "log_filters": "filter_id BIGINT, filter_name STRING, addresses ARRAY<STRING>, topics ARRAY<ARRAY<STRING>>",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with an explicit schema, so no file is opened until the query runs."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream. The path is a glob because a literal path would have to be a folder."""
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )
