"""Binary serialization of vectors for transfer between tasks, preserving their input precision."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import ragged
from tillhouse.llm.text import to_binary_array, flatten_binary_array


@dataclass(frozen=True)
class VectorSpace:
    """The storage dtype of vectors and the minimum cosine similarity for two of them to match."""

    dtype: str
    threshold: float

    @property
    def angle(self) -> float:
        """The maximum angle between matching vectors, in radians."""
        return math.acos(self.threshold)

    def pack(self, vectors: pa.ListArray) -> pa.Array:
        """Serialize each vector to bytes, or null if it is null, empty, zero or has a null or non-finite component."""
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(self.dtype)
        bounds = ragged.lengths_to_bounds(
            pc.list_value_length(vectors).fill_null(0).to_numpy()
        )
        is_valid = ragged.segment_sum(values != 0, bounds, bool) & ~ragged.segment_sum(
            ~np.isfinite(values), bounds, bool
        )
        return pc.if_else(
            is_valid, to_binary_array(values, bounds * values.itemsize), None
        )

    def units(self, packed: pa.Array) -> np.ndarray:
        """Deserialize packed vectors of the same dimension into L2-normalized float64 rows."""
        matrix = (
            flatten_binary_array(packed, self.dtype)[0]
            .reshape(len(packed), -1)
            .astype(np.float64)
        )
        # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme components.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        return matrix / np.sqrt(np.vecdot(matrix, matrix))[:, None]

    def units_by_length(
        self, packed: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group packed vectors by dimension and yield each group's positions and unit vectors."""
        sizes = pc.binary_length(packed).to_numpy()
        for size in np.unique(sizes):
            positions = np.flatnonzero(sizes == size)
            yield positions, self.units(packed.take(positions))
