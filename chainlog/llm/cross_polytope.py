"""Cross-polytope locality-sensitive hashing (LSH): hash a randomly rotated unit vector to its nearest signed axis."""

from dataclasses import dataclass

import numpy as np

_ROUNDS = 3
_MAX_PROBE_COSTS = 2_000_000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash functions for multiple LSH tables. Bucket ids are unique across tables.

    Each table concatenates one polytope hash per entry of ``axes``, which gives the number of rotated dimensions
    that polytope uses. ``signs`` holds a random diagonal for each table, polytope and rotation round.
    """

    axes: tuple[int, ...]
    signs: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, num_tables: int, num_bits: int, seed: int
    ) -> "CrossPolytopeHash":
        """Sample random hash functions for ``num_tables`` tables of ``2 ** num_bits`` buckets each."""
        padded_dim = 1 << (dimensions - 1).bit_length()
        num_full_polytopes, remaining_bits = divmod(num_bits, padded_dim.bit_length())
        axes = (padded_dim,) * num_full_polytopes + (
            (1 << remaining_bits - 1,) if remaining_bits else ()
        )
        return cls(
            axes,
            np.random.default_rng(seed).choice(
                np.float32([-1, 1]), (num_tables, len(axes), _ROUNDS, padded_dim)
            ),
        )

    @property
    def table_size(self) -> int:
        """The number of buckets in a table."""
        return int(np.prod([2 * num_axes for num_axes in self.axes]))

    def buckets(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to contain neighbours, per vector and table.

        The vector's own bucket comes first.
        """
        batch_size = max(_MAX_PROBE_COSTS // (2 * self.signs.shape[-1] * num_probes), 1)
        bucket_ids = np.empty((len(vectors), len(self.signs), num_probes), np.int64)
        for start in range(0, len(vectors), batch_size):
            unit_vectors = self._unit_columns(vectors[start : start + batch_size])
            for table in range(len(self.signs)):
                bucket_ids[start : start + batch_size, table] = self._probe(
                    unit_vectors, table, num_probes
                )
        return bucket_ids

    def _unit_columns(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.signs.shape[-1], len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T[: len(unit_vectors)]
        return unit_vectors

    def _probe(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Find the lowest-cost buckets in one table using beam search.

        A vertex's cost is the squared difference between its projection and that of the nearest vertex.
        Costs are additive, so only the lowest-cost prefixes need to be kept.
        """
        codes = np.full((unit_vectors.shape[1], 1), table)
        costs = np.zeros((unit_vectors.shape[1], 1), np.float32)
        for num_axes, diagonals in zip(self.axes, self.signs[table], strict=True):
            rotated = unit_vectors
            for diagonal in diagonals:
                rotated = hadamard_transform(rotated * diagonal[:, None])
            projections = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            vertex_costs = (projections.max(axis=1, keepdims=True) - projections) ** 2
            total_costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                len(projections), -1
            )
            best = (
                total_costs.argmin(axis=1)[:, None]
                if num_probes == 1
                else np.argsort(total_costs, kind="stable")[:, :num_probes]
            )
            prefixes, vertices = np.divmod(best, 2 * num_axes)
            codes = (
                np.take_along_axis(codes, prefixes, axis=1) * 2 * num_axes + vertices
            )
            costs = np.take_along_axis(total_costs, best, axis=1)
        return codes


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. The length must be a power of two."""
    length = len(columns)
    for level in range(length.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        ).reshape(length, -1)
    return columns / length**0.5
