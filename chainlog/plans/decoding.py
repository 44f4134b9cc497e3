"""Jobs that decode stored events using SQL or ABI definitions."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from chainlog.abi import matching, parameters, typed_tables
from chainlog.sources import catalog
from chainlog.sources.tables import read_table
from chainlog.workspace import new_folder


def staging_transfers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the events table in the catalog, create the staging transfers view and return its rows."""
    work_dir = new_folder(spark, "raw")
    schema = PurePosixPath(work_dir).name
    catalog.create_schema(spark, schema, work_dir)
    catalog.create_schema(spark, f"{schema}_staging", f"{work_dir}/staging")
    catalog.register_events(spark, f"{schema}.events", f"{data_dir}/raw_events.parquet")
    return spark.table(
        catalog.publish_transfers_view(spark, f"{schema}.events", f"{schema}_staging")
    )


def sql_decode_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the address and uint256 decoders as SQL functions and apply them to topics and data words."""
    catalog.install_decoders(spark)
    return spark.sql(
        """SELECT id,
            decode_address_topic(split_part(topics, ',', 2)) AS topic2_address,
            decode_uint256(split_part(topics, ',', 4)) AS topic4_number,
            decode_uint256(raw_data) AS first_word,
            decode_uint256('0x' || substr(raw_data, 67)) AS second_word
        FROM {events}""",
        events=read_table(spark, data_dir, "raw_events"),
    )


def contract_event_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by contract and signature, identifying signatures with no ABI definition."""
    return matching.count_events_by_contract(*_read_events_and_abis(spark, data_dir))


def abi_decode_static_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event's fixed-size parameters as strings."""
    return parameters.decode_static_parameters(*_read_events_and_abis(spark, data_dir))


def abi_decode_dynamic_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event's string, bytes and array parameters as strings."""
    return parameters.decode_dynamic_parameters(*_read_events_and_abis(spark, data_dir))


def abi_decode_nested_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event's tuple and array parameters into lists of typed components."""
    return parameters.decode_nested_parameters(*_read_events_and_abis(spark, data_dir))


def abi_typed_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one decoded table per ABI definition and return the table manifest."""
    events, abis = _read_events_and_abis(spark, data_dir)
    tables = typed_tables.TypedEventTables(spark, new_folder(spark, "decoded"))
    tables.rebuild(events, abis)
    return tables.manifest(abis)


def _read_events_and_abis(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_events"), read_table(
        spark, data_dir, "event_abis"
    )
