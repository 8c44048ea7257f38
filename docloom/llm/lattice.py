"""Locality-sensitive hashing on the E8 lattice (Jegou et al., 2008), with the decoder of Conway and Sloane (1982).

E8 is the best known quantizer in eight dimensions: its Voronoi cells are nearly spherical, so nearby points collide
more often than in a grid with cells of the same volume.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

from docloom.llm.batches import mix64

RANK = 8

# The 240 shortest vectors of E8: the offsets from a lattice point to the centres of its adjacent cells.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=RANK) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=RANK) if sum(root) % 2 == 0]
)


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row. E8 is the union of D8 and D8 shifted by 0.5 in every coordinate."""
    unshifted = _nearest_in_d8(points)
    shifted = _nearest_in_d8(points - 0.5) + 0.5
    unshifted_is_nearer = np.square(points - unshifted).sum(axis=1) <= np.square(
        points - shifted
    ).sum(axis=1)
    return np.where(unshifted_is_nearer[:, None], unshifted, shifted)


def _nearest_in_d8(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer vectors with an even sum.

    If rounding gives an odd sum, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    odd_sum_idx = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_sum_idx] - rounded[odd_sum_idx]
    max_error_idx = np.abs(errors).argmax(axis=1)
    rounded[odd_sum_idx, max_error_idx] += np.copysign(
        1, errors[np.arange(len(odd_sum_idx)), max_error_idx]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` independent hashes, each projecting a vector onto ``blocks`` copies of E8.

    A vector's cell is defined by its nearest lattice point in each block. The ``probes`` neighbouring cells with the
    closest boundaries are also probed. Projections are scaled so that two vectors separated by the search radius
    differ by ``spread`` per coordinate.
    """

    tables: int = 14
    blocks: int = 2
    probes: int = 3
    spread: float = 0.125
    seed: int = 0

    @classmethod
    def for_size(cls, num_vectors: int) -> "LatticeHash":
        """Choose parameters for the dataset size, with a false negative rate below 1e-6 at the search radius.

        Each extra block cuts cell occupancy roughly 100-fold and needs about twice as many tables for the same recall.
        """
        if num_vectors <= 5_000_000:
            return cls(tables=14, blocks=2)
        return (
            cls(tables=27, blocks=3)
            if num_vectors <= 1_000_000_000
            else cls(tables=51, blocks=4)
        )

    def cells(self, vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return 64-bit cell IDs per vector and table: the vector's own cell first, then its probed neighbours."""
        num_vectors, num_dims = vectors.shape
        rng = np.random.default_rng([self.seed, num_dims])
        cell_ids = np.empty((num_vectors, self.tables, 1 + self.probes), np.int64)
        for table in range(self.tables):
            projection = rng.normal(
                0, self.spread / radius, (num_dims, self.blocks * RANK)
            )
            points = (
                vectors @ projection + rng.uniform(0, 2, self.blocks * RANK)
            ).reshape(-1, RANK)
            centres = nearest_lattice_points(points)
            probe_scores = ((points - centres) @ ROOTS.T).reshape(num_vectors, -1)
            probe_idx = np.argpartition(-probe_scores, self.probes, axis=1)[
                :, : self.probes
            ]
            # IDs are linear in the cell's doubled coordinates, so a neighbour's ID is the base ID plus an offset.
            coefficients = rng.integers(-(2**63), 2**63, (self.blocks, RANK))
            base_ids = (2 * centres).astype(np.int64).reshape(
                num_vectors, -1
            ) @ coefficients.ravel()
            offsets = (coefficients @ (2 * ROOTS).astype(np.int64).T).ravel()
            cell_ids[:, table] = (
                np.column_stack([base_ids, base_ids[:, None] + offsets[probe_idx]])
                + table
            )
        return mix64(cell_ids).view(np.int64)
