"""The local-moving phase of one Louvain level, in which all nodes synchronously pick a neighbouring community.

A level takes dozens of sweeps, so its edges are partitioned into shards by node only once. A sweep shuffles only
messages: rows that carry an array of community labels and an array of amounts from one shard to another.
The sending and receiving shards order their shared edges identically, so messages need no node IDs.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainlog.operators.groups import derive_columns
from chainlog.workspace import (
    cached,
    configured,
    materialize,
    materialize_measured,
    drop_scratch_tables,
)

SHARD_EDGES = 500_000

# Shards may be smaller than the target size by up to this factor, to use cores that would otherwise be idle.
_MAX_SUBSAMPLING_LEVEL = 10

# Modularity is a sum of doubles, so treat changes this small as floating-point error.
_ROUNDING_TOLERANCE = 1e-12

_LAYOUT_SCHEMA = """shard INT, nodes BINARY, strengths BINARY, senders BINARY, cuts BINARY,
    receivers BINARY, weights BINARY, loops BINARY"""
_MESSAGE_SCHEMA = "shard INT, origin INT, labels BINARY, amounts BINARY"
_MOVES_SCHEMA = "shard INT, part DOUBLE, strengths BINARY, labels BINARY, to_larger BINARY, to_smaller BINARY"


def optimize_modularity(
    graph: DataFrame, shard_edges: int = SHARD_EDGES
) -> DataFrame | None:
    """Starting from singleton communities, sweep until neither move direction improves modularity.

    Moves that improve modularity individually can reduce it when combined, so a sweep with no gain is rolled back.
    Return the node labels, or None if modularity never improved.
    """
    edge_count, total_weight = graph.selectExpr("count(*)", "sum(weight)").first()
    if not total_weight:
        return None
    min_shards = edge_count / shard_edges
    cores = graph.sparkSession.sparkContext.defaultParallelism
    # Use at least two shards, because Spark would reshuffle a single partition at every step.
    level = _LouvainLevel(
        ceil(max(2, min_shards, min(min_shards * _MAX_SUBSAMPLING_LEVEL, cores))),
        total_weight,
    )
    sharded = derive_columns(graph, shard=f"CAST(node % {level.shards} AS INT)")
    layout = materialize(level.deliver(sharded, level.lay_out, _LAYOUT_SCHEMA))
    partitioned_layout = layout.repartitionById(level.shards, "shard")
    # Disable AQE: the partitioning is fixed, so replanning after each step only adds overhead.
    with configured(graph.sparkSession, "spark.sql.adaptive.enabled", "false"), cached(
        partitioned_layout
    ):
        initial, best_modularity = level.sweep(
            partitioned_layout,
            layout.selectExpr("shard", "strengths", "nodes AS labels"),
        )
        best, failures = initial, 0
        for direction in cycle(["to_larger", "to_smaller"]):
            candidate, modularity = level.sweep(
                partitioned_layout,
                best.selectExpr("shard", "strengths", f"{direction} AS labels"),
            )
            if modularity > best_modularity + _ROUNDING_TOLERANCE:
                drop_scratch_tables(best)
                best, best_modularity, failures = candidate, modularity, 0
            else:
                drop_scratch_tables(candidate)
                failures += 1
            if failures == 2:
                break
    packed_labels = layout.select("shard", "nodes").join(
        best.select("shard", "labels").hint("merge"), "shard"
    )
    labels = (
        None
        if best is initial
        else materialize(
            packed_labels.mapInArrow(_unpack_labels, "node BIGINT, label BIGINT")
        )
    )
    drop_scratch_tables(layout, best)
    return labels


@dataclass(frozen=True)
class _LouvainLevel:
    """Sweep steps for a graph with ``total`` edge weight. Nodes and labels are partitioned by ID modulo ``shards``."""

    shards: int
    total: float

    def sweep(
        self, partitioned_layout: DataFrame, members: DataFrame
    ) -> tuple[DataFrame, float]:
        """Return each node's best moves and the current modularity, excluding the constant self-loop term."""
        volumes = self.deliver(
            members.mapInArrow(self.report, _MESSAGE_SCHEMA),
            self.add_up,
            _MESSAGE_SCHEMA,
        )
        local_labels = members.selectExpr(
            "shard", "-1 AS origin", "labels", "NULL AS amounts"
        )
        messages = self.deliver(
            volumes.union(local_labels),
            self.announce,
            _MESSAGE_SCHEMA,
            partitioned_layout.select("shard", "senders", "cuts"),
        )
        moves = self.deliver(
            messages,
            self.weigh_moves,
            _MOVES_SCHEMA,
            partitioned_layout.drop("nodes", "senders", "cuts"),
        )
        moves, metrics = materialize_measured(
            moves, modularity=f"sum(part) / {self.total}D"
        )
        return moves, metrics["modularity"]

    def deliver(
        self,
        rows: DataFrame,
        step: Callable,
        schema: str,
        partitioned_layout: DataFrame | None = None,
    ) -> DataFrame:
        """Repartition by ``shard`` and apply ``step`` in one task per shard, cogrouping with the layout if given."""
        grouped = rows.repartitionById(self.shards, "shard").groupBy("shard")
        # Wrap in a lambda: Spark would count a bound method's ``self`` as a parameter and pass the grouping key.
        if partitioned_layout is None:
            return grouped.applyInArrow(lambda table: step(table), schema)
        return (
            partitioned_layout.groupBy("shard")
            .cogroup(grouped)
            .applyInArrow(lambda layout, table: step(layout, table), schema)
        )

    def lay_out(self, edges: pa.Table) -> pa.Table:
        """Build a shard's layout, indexing its edges in both send order and receive order.

        Each node gets a zero-weight self-loop so that its current community is always a candidate.
        """
        node, neighbour, weight = (
            edges[name].to_numpy() for name in ("node", "neighbour", "weight")
        )
        nodes, node_index = np.unique(node, return_inverse=True)
        strengths = np.bincount(node_index, weight)
        is_non_loop = node != neighbour
        node_index = np.concatenate([node_index[is_non_loop], np.arange(len(nodes))])
        neighbour = np.concatenate([neighbour[is_non_loop], nodes])
        weight = np.concatenate([weight[is_non_loop], np.zeros(len(nodes))])
        send_order = np.lexsort([node_index, neighbour, neighbour % self.shards])
        receive_order = np.lexsort([neighbour, node_index, neighbour % self.shards])
        return _build_shard_row(
            edges,
            nodes=nodes.astype(np.int64),
            strengths=strengths,
            senders=node_index[send_order],
            cuts=np.searchsorted(
                neighbour[send_order] % self.shards, np.arange(1, self.shards)
            ),
            receivers=node_index[receive_order],
            weights=weight[receive_order],
            loops=np.flatnonzero(receive_order >= is_non_loop.sum()),
        )

    def report(self, members: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum a shard's node strengths by community and send each partial volume to the shard that owns the label."""
        for row in _iter_rows(members):
            labels, label_index, offsets = self._communities(row)
            partial_volumes = np.bincount(
                label_index, _decompress_arrays(row["strengths"], np.float64)
            )
            messages = _build_shard_messages(
                row,
                range(self.shards),
                np.split(labels, offsets),
                np.split(partial_volumes, offsets),
            )
            yield from messages.to_batches()

    def add_up(self, messages: pa.Table) -> pa.Table:
        """Sum the partial volumes by community and send the totals back to each originating shard."""
        messages = messages.sort_by("origin")
        requested_labels = [
            _decompress_arrays([labels]) for labels in messages["labels"]
        ]
        _, label_index = np.unique(
            np.concatenate(requested_labels), return_inverse=True
        )
        volumes = np.bincount(
            label_index, _decompress_arrays(messages["amounts"], np.float64)
        ).round(6)[label_index]
        responses = np.split(
            volumes, np.cumsum([len(labels) for labels in requested_labels])[:-1]
        )
        return _build_shard_messages(
            messages,
            messages["origin"].to_pylist(),
            [labels[:0] for labels in requested_labels],
            responses,
        )

    def announce(self, layout: pa.Table, messages: pa.Table) -> pa.Table:
        """Send each node's community label and volume to its neighbours.

        The shard's own labels have ``origin`` -1, so they sort before the volume responses.
        """
        messages = messages.sort_by("origin")
        labels, label_index, _ = self._communities(messages[:1])
        volumes = _decompress_arrays(messages["amounts"][1:], np.float64)
        indices_by_shard = np.split(
            label_index[_decompress_arrays(layout["senders"])],
            _decompress_arrays(layout["cuts"]),
        )
        return _build_shard_messages(
            layout,
            range(self.shards),
            [labels[idx] for idx in indices_by_shard],
            [volumes[idx] for idx in indices_by_shard],
        )

    def weigh_moves(self, layout: pa.Table, homes: pa.Table) -> pa.Table:
        """Compute each node's best move in each direction and the shard's modularity contribution, ``part``.

        ``homes`` holds the neighbours' community labels and volumes. A sweep applies either the ``to_larger`` or
        the ``to_smaller`` moves, never both, which prevents two nodes from swapping communities.
        """
        homes = homes.sort_by("origin")
        label, volume = _decompress_arrays(homes["labels"]), _decompress_arrays(
            homes["amounts"], np.float64
        )
        node, loops = _decompress_arrays(layout["receivers"]), _decompress_arrays(
            layout["loops"]
        )
        strengths = _decompress_arrays(layout["strengths"], np.float64)
        current_label = label[loops]
        current_volume = volume[loops]

        candidate_key = np.ravel_multi_index(
            [node, label], [len(loops), label.max() + 1]
        )
        order = np.argsort(candidate_key)
        starts = np.flatnonzero(np.diff(candidate_key[order], prepend=-1))
        weight_to_community = np.add.reduceat(
            _decompress_arrays(layout["weights"], np.float64)[order], starts
        )
        node, label, volume = (
            values[order[starts]] for values in (node, label, volume)
        )

        is_current = label == current_label[node]
        strength = strengths[node]
        gain = (
            weight_to_community
            - strength * (volume - is_current * strength) / self.total
        ).round(9)
        improving = np.flatnonzero(gain > gain[is_current][node])
        improving = improving[
            np.lexsort([label[improving], volume[improving], gain[improving]])[::-1]
        ]
        node, label, volume = node[improving], label[improving], volume[improving]
        is_larger = np.where(
            volume == current_volume[node],
            label > current_label[node],
            volume > current_volume[node],
        )
        moves = {"to_larger": current_label.copy(), "to_smaller": current_label.copy()}
        for new_labels, mask in zip(
            moves.values(), [is_larger, ~is_larger], strict=True
        ):
            moved_nodes, best_index = np.unique(node[mask], return_index=True)
            new_labels[moved_nodes] = label[mask][best_index]
        contribution = np.sum(
            weight_to_community[is_current] - strengths * current_volume / self.total
        )
        return _build_shard_row(
            layout, strengths=strengths, labels=current_label, **moves
        ).add_column(1, "part", [[contribution]])

    def _communities(
        self, members: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct labels sorted by owning shard, each node's index into them, and the shard offsets."""
        labels = _decompress_arrays(members["labels"])
        stride = labels.max() + 1
        keys, label_index = np.unique(
            labels % self.shards * stride + labels, return_inverse=True
        )
        return (
            keys % stride,
            label_index,
            np.searchsorted(keys, np.arange(1, self.shards) * stride),
        )


def _unpack_labels(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(found):
        yield pa.record_batch(
            {
                "node": _decompress_arrays(row["nodes"]),
                "label": _decompress_arrays(row["labels"]),
            }
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _build_shard_row(source: pa.Table, **arrays: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "shard": source["shard"][:1],
            **{name: [_compress_array(values)] for name, values in arrays.items()},
        }
    )


def _build_shard_messages(
    source: pa.Table | pa.RecordBatch,
    shards: Sequence[int],
    labels: list,
    amounts: list,
) -> pa.Table:
    """Build one message from the ``source`` shard to each of ``shards``, skipping those with no amounts."""
    non_empty = [i for i, values in enumerate(amounts) if len(values)]
    columns = {
        "shard": pa.array([shards[i] for i in non_empty], pa.int32()),
        "origin": pa.repeat(source["shard"][0], len(non_empty)),
        "labels": [_compress_array(labels[i]) for i in non_empty],
        "amounts": [_compress_array(amounts[i]) for i in non_empty],
    }
    return pa.table(columns)


def _compress_array(values: np.ndarray) -> bytes:
    """Serialize an array as its byte length followed by its data, zstd-compressed because most bytes are zero."""
    return values.nbytes.to_bytes(8) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def _decompress_arrays(
    column: Iterable[pa.Scalar], kind: type = np.int64
) -> np.ndarray:
    """Decompress the arrays in a column and concatenate them into one array of dtype ``kind``."""
    blobs = (value.as_py() for value in column)
    return np.frombuffer(
        b"".join(
            pa.decompress(blob[8:], int.from_bytes(blob[:8]), "zstd") for blob in blobs
        ),
        kind,
    )
