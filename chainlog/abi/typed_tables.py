"""Decode events into tables with one typed column per ABI input."""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from chainlog.abi.matching import deduplicate_declarations, join_declarations
from chainlog.abi.types import Scalar, decode_values, parse_type
from chainlog.functions import topics
from chainlog.operators.decoding import lowercase_columns
from chainlog.operators.groups import aggregate_by_key
from chainlog.schemas import EVENT_SCHEMA
from chainlog.sources.folders import CommitFolder, unique_label
from chainlog.workspace import materialize

_EVENT_ID_COLUMNS = (
    "id",
    "contract_address",
    "block_number",
    "transaction_hash",
    "log_index",
)
_PARALLEL_WRITES = 8


def build_input_columns(declaration: Row) -> dict[str, str]:
    """Map each input's column name to the SQL expression that decodes it from a lowercased event.

    Indexed strings, arrays and tuples decode to null because the topic stores only their hash.
    """
    inputs = [
        param or Row(param_name=None, param_type=None, is_indexed=None)
        for param in declaration.inputs
    ]
    types = [parse_type(param.param_type) for param in inputs]
    non_indexed_types = [
        abi_type
        for param, abi_type in zip(inputs, types, strict=True)
        if not param.is_indexed
    ]
    data_exprs = iter(decode_values(non_indexed_types, "substr(raw_data, 3)"))
    columns, topic_index = {}, 1
    for position, (param, abi_type) in enumerate(zip(inputs, types, strict=True), 1):
        name = f"arg_{_sanitize_column_name(param.param_name) or position}"
        while name in columns:
            name += f"_{position}"
        if param.is_indexed:
            topic_index += 1
            is_static_scalar = isinstance(abi_type, Scalar) and abi_type.static_slots
            columns[name] = abi_type.decode(
                f"substr({topics.topic_at('topics', topic_index)}, 3)"
                if is_static_scalar
                else "''"
            )
        else:
            columns[name] = next(data_exprs)
    return columns


def _sanitize_column_name(name: str | None) -> str:
    """Convert an ABI name to snake case, replacing characters that are invalid in a column name."""
    return re.sub(
        r"[^a-z0-9]+", "_", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name or "").lower()
    ).strip("_")


class TypedEventTables:
    """One decoded table per declaration in use, plus one for undecodable events."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = CommitFolder(spark, path)

    def rebuild(self, events: DataFrame, abis: DataFrame) -> None:
        """Replace all tables. Events are partitioned by ``abi_id`` once, so each table scans only its partition."""
        declarations = deduplicate_declarations(abis).drop("event_name", "inputs")
        partitioned_events = materialize(
            join_declarations(events, declarations, keep_undecodable=True),
            partition_by=["abi_id"],
        )
        with self._versions.committing(
            unique_label()
        ) as commit_dir, ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            CommitFolder(self.spark, f"{commit_dir}/decoded")
            inherit_properties = inheritable_thread_target(self.spark)
            for tables in batched(
                _iter_event_tables(partitioned_events, abis), 4 * _PARALLEL_WRITES
            ):
                futures = [
                    pool.submit(
                        inherit_properties(df.write.parquet), f"{commit_dir}/{name}"
                    )
                    for name, df in tables
                ]
                for future in futures:
                    future.result()

    def read(self, abi_id: int) -> DataFrame:
        """Read the decoded events for one declaration."""
        return self.spark.read.parquet(
            f"{self._versions.current_path()}/decoded/abi_id={abi_id}"
        )

    def read_undecoded(self) -> DataFrame:
        """Read the raw events that are malformed or have no matching declaration."""
        return self.spark.read.schema(EVENT_SCHEMA).parquet(
            f"{self._versions.current_path()}/undecoded"
        )

    def manifest(self, abis: DataFrame) -> DataFrame:
        """Return table statistics per declaration. Unused declarations and discarded duplicates have zero counts."""
        reader = self.spark.read.schema(
            "contract_address STRING, block_number BIGINT, abi_id BIGINT"
        )
        stats = aggregate_by_key(
            reader.parquet(f"{self._versions.current_path()}/decoded"),
            ["abi_id"],
            events="count(*)",
            contracts="count(DISTINCT contract_address)",
            first_block="min(block_number)",
            last_block="max(block_number)",
        )
        return (
            abis.select("abi_id", "event_name")
            .join(stats, "abi_id", "left")
            .fillna(0, ["events", "contracts"])
        )


def _iter_event_tables(
    partitioned_events: DataFrame, abis: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each table's relative path and DataFrame. Declarations are fetched lazily, one partition at a time."""
    yield "undecoded", partitioned_events.where("abi_id IS NULL").drop("abi_id")
    for declaration in abis.join(
        partitioned_events.select("abi_id").distinct(), "abi_id", "left_semi"
    ).toLocalIterator():
        columns = (
            f"{expr} AS {name}"
            for name, expr in build_input_columns(declaration).items()
        )
        events = lowercase_columns(
            partitioned_events.where(f"abi_id = {declaration.abi_id}")
        )
        yield f"decoded/abi_id={declaration.abi_id}", events.selectExpr(
            *_EVENT_ID_COLUMNS, *columns
        )
