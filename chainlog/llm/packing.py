"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its pieces'
squared lengths under intra-document attention. Pieces are assigned round-robin to groups of bounded
size, so that each group matches the corpus's length distribution, and the groups are packed independently.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chainlog.llm.expressions import unwrap_rows, wrap_rows
from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.operators.ordered import number_rows
from chainlog.workspace import materialize_measured

GROUP_PIECES = 8192


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits and their ``weights`` in the best-fit score.

    ``attention`` defaults to the cost of a single piece that fills the sequence.
    """

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    @property
    def capacities(self) -> tuple[int, int, int]:
        """The limits on tokens, documents and attention cost."""
        return self.tokens, self.documents, self.attention or self.tokens**2


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each (``doc_id``, ``piece``, ``length``) row.

    Existing columns with those names are overwritten; all others are preserved. Pieces are contiguous from
    offset 0, and the result does not depend on partitioning. Rows with null or duplicate ids are packed normally,
    and duplicates go to different groups if there are several. A null length is treated as 0, and empty
    input returns no rows. Raises ``ValueError`` if a piece exceeds the sequence limits.
    """
    rows = wrap_rows(
        pieces,
        length="CAST(coalesce(length, 0) AS BIGINT)",
        draw="xxhash64(doc_id, piece)",
    )
    rows, metrics = materialize_measured(
        rows, pieces="count(*)", longest="coalesce(max(length), 0)"
    )
    if (
        _compute_capacity_demands(np.array([metrics["longest"]])) > limits.capacities
    ).any():
        raise ValueError(f"a piece of {metrics['longest']} tokens exceeds {limits}")
    n_groups = max(-(-metrics["pieces"] // group_pieces), 1)
    assigned = derive_columns(
        number_rows(rows, ["length", "draw"], "number"), group=f"number % {n_groups}"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("number", "descending")])
        local_ids, offsets = pack_best_fit(group["length"].to_numpy(), limits)
        sequence_ids = local_ids * n_groups + group["group"][0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return unwrap_rows(
        assigned.groupBy("group").applyInArrow(pack_group, schema),
        sequence_id="sequence_id",
        offset="offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sequences = aggregate_by_key(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    concat_expr = "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids"
    return sequences.selectExpr(
        "sequence_id", concat_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def pack_best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return the sequence id and offset of each.

    Among the sequences it fits in, a piece is assigned to the one left with the smallest weighted norm of
    relative residual capacities. Ties go to the earliest sequence. If it fits in none, a new one is opened.
    """
    capacities = np.array(limits.capacities, np.float64)
    scales = np.array(limits.weights) / capacities**2
    residuals = np.repeat(capacities[:, None], len(lengths), axis=1)
    sequence_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    n_sequences = 0
    for piece_idx, demand in enumerate(_compute_capacity_demands(lengths)):
        candidates = np.flatnonzero(residuals[0, :n_sequences] >= demand[0])
        remaining = residuals.take(candidates, axis=1) - demand[:, None]
        fits = remaining.min(axis=0) >= 0
        best_idx = (
            candidates[np.where(fits, scales @ remaining**2, np.inf).argmin()]
            if fits.any()
            else n_sequences
        )
        n_sequences = max(n_sequences, best_idx + 1)
        sequence_ids[piece_idx], offsets[piece_idx] = (
            best_idx,
            limits.tokens - residuals[0, best_idx],
        )
        residuals[:, best_idx] -= demand
    return sequence_ids, offsets


def _compute_capacity_demands(lengths: np.ndarray) -> np.ndarray:
    return np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
