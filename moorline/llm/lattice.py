"""Locality-sensitive hashing of unit vectors on the E8 lattice (Jégou et al., ICASSP 2008)."""

from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import product

import numpy as np

from moorline.llm.tasks import splitmix64

_TABLE_BITS = 8

# The 240 minimal vectors of E8: the offsets from a Voronoi cell to the cells that share a facet with it.
NEIGHBOUR_OFFSETS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=8) if offset.count(0) == 6]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row of eight coordinates (Conway and Sloane, 1982)."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(-1, keepdims=True) <= np.square(
        points - half_integer
    ).sum(-1, keepdims=True)
    return np.where(use_integer, integer, half_integer)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(-1, keepdims=True)
    return rounded + is_max_error * (rounded.sum(-1, keepdims=True) % 2) * np.where(
        errors < 0, -1, 1
    )


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH. Each table projects a vector to ``blocks`` 8-dimensional blocks and decodes each to E8.

    Together, the lattice points identify the vector's cell. A query also probes the ``probes`` neighboring
    cells with the nearest facets. More blocks or a larger ``scale`` reduce false positives; more ``tables``
    or probes improve recall. The defaults give 99% recall at a cosine similarity of 0.95 and nearly 100%
    above 0.97, while fewer than one in 100,000 unrelated pairs collide.
    """

    tables: int = 12
    blocks: int = 3
    probes: int = 6
    scale: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.tables <= 1 << _TABLE_BITS
            or not 0 <= self.probes < self.blocks * len(NEIGHBOUR_OFFSETS)
        ):
            raise ValueError(f"tables or probes out of range in {self}")

    def home(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return one row per unit vector, holding only the key of its own cell in ``table``."""
        return replace(self, probes=0).cells(unit_vectors, table)

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return one row per unit vector: the key of its own cell in ``table``, followed by the probe keys."""
        n_vectors, dimensions = unit_vectors.shape
        projection, shift, coefficients = _random_table_params(self, table, dimensions)
        points = (_quantize(unit_vectors) @ projection + shift).reshape(
            n_vectors, self.blocks, 8
        )
        nearest = nearest_e8_point(points)
        keys = ((2 * nearest).astype(np.int64) * coefficients).sum(axis=(1, 2))[
            :, None
        ] + dimensions
        if self.probes:
            probe_scores = (
                (points - nearest).reshape(-1, 8) @ NEIGHBOUR_OFFSETS.T
            ).reshape(n_vectors, -1)
            probe_idx = np.argpartition(-probe_scores, self.probes, axis=1)[
                :, : self.probes
            ]
            # Keys are linear in the coordinates, so a neighbor's key is the cell's key plus the offset's key.
            offset_keys = (
                coefficients @ (2 * NEIGHBOUR_OFFSETS).astype(np.int64).T
            ).ravel()
            keys = np.hstack([keys, keys + offset_keys[probe_idx]])
        return splitmix64(keys).view(np.int64) << _TABLE_BITS | table


def table_index(cell_keys: np.ndarray) -> np.ndarray:
    return cell_keys & ((1 << _TABLE_BITS) - 1)


@lru_cache(maxsize=256)
def _random_table_params(
    hashing: LatticeHash, table: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([hashing.seed, table, dimensions])
    projection = rng.normal(0, hashing.scale, (dimensions, 8 * hashing.blocks))
    shift = rng.uniform(0, 2, 8 * hashing.blocks)
    return (
        _quantize(projection),
        _quantize(shift),
        rng.integers(0, 1 << 63, (hashing.blocks, 8)),
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so that products are exact and cell keys are deterministic across batches and machines."""
    return np.rint(values * 2**20) / 2**20
