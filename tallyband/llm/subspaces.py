"""Geometry for the subspace join: random rotation, grid partitioning and per-subspace distance checks.

Unit vectors with cosine similarity of at least ``t`` lie within a squared distance of ``2 - 2t``. If their coordinates
are split among subspaces, at least one subspace contributes no more than its proportional share of that distance. A
random rotation first spreads the variance evenly, so that unrelated vectors are far apart in every subspace.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Rotated coordinates are quantised to multiples of 1 / SCALE. This makes distances exact in float32, so all tasks
# agree on which subspaces a pair is close in.
SCALE = 1024

# Maximum number of grid bisections per axis; finer cells would be much narrower than the search radius.
MAX_HALVINGS = 3

SWEEP_ROWS = 1024


@dataclass(frozen=True)
class Subspaces:
    """Splits ``length``-dimensional vectors into ``width``-dimensional subspaces, padding to a multiple of ``width``."""

    length: int
    width: int
    threshold: float

    @property
    def count(self) -> int:
        return math.ceil(self.length / self.width)

    @property
    def budget(self) -> float:
        """The squared distance limit per subspace, including a margin for worst-case rounding error."""
        return (
            SCALE * math.sqrt((2 - 2 * self.threshold) / self.count)
            + math.sqrt(self.width)
        ) ** 2

    def rotation(self) -> np.ndarray:
        """Return the matrix that maps unit vectors to rotated, scaled coordinates."""
        gaussian = np.random.default_rng(0).standard_normal(
            (self.count * self.width, self.length)
        )
        return SCALE * np.linalg.qr(gaussian)[0].T

    def part(self, coordinates: np.ndarray, subspace: int) -> np.ndarray:
        """Project the coordinates onto one subspace."""
        return coordinates[
            :, subspace * self.width : (subspace + 1) * self.width
        ].astype(np.float32)

    def are_close(
        self, left: np.ndarray, right: np.ndarray, subspace: int
    ) -> np.ndarray:
        """Return a mask of the ``left``/``right`` row pairs that are within the distance limit in one subspace."""
        left_points = self.part(left, subspace)
        right_points = self.part(right, subspace)
        distances = left_points @ (-2 * right_points.T)
        distances += np.square(left_points).sum(axis=1)[:, None]
        distances += np.square(right_points).sum(axis=1)
        return distances <= self.budget

    def candidates(
        self,
        coordinates: np.ndarray,
        left: np.ndarray,
        right: np.ndarray | None,
        subspace: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``left`` and ``right`` row blocks with a mask of the pairs close in this subspace but no earlier one.

        Both sides are sorted and swept along one axis, so a block is only compared with rows within the search radius
        on that axis. If ``right`` is None, ``left`` is self-joined.
        """
        sweep_key = self.part(coordinates, subspace)[:, -1]
        radius = math.ceil(math.sqrt(self.budget))
        left = left[np.argsort(sweep_key[left])]
        sorted_right = left if right is None else right[np.argsort(sweep_key[right])]
        for left_start in range(0, len(left), SWEEP_ROWS):
            left_block = left[left_start : left_start + SWEEP_ROWS]
            lo, hi = np.searchsorted(
                sweep_key[sorted_right],
                [
                    sweep_key[left_block[0]] - radius,
                    sweep_key[left_block[-1]] + radius + 1,
                ],
            )
            for right_start in range(
                left_start if right is None else lo, hi, SWEEP_ROWS
            ):
                right_block = sorted_right[
                    right_start : min(right_start + SWEEP_ROWS, hi)
                ]
                is_close = self.are_close(
                    coordinates[left_block], coordinates[right_block], subspace
                )
                if right is None and right_start == left_start:
                    is_close = np.triu(is_close, 1)
                left_mask = is_close.any(axis=1)
                right_mask = is_close.any(axis=0)
                left_rows = left_block[left_mask]
                right_rows = right_block[right_mask]
                is_close = is_close[left_mask][:, right_mask]
                for prev_subspace in range(subspace):
                    if is_close.any():
                        is_close &= ~self.are_close(
                            coordinates[left_rows],
                            coordinates[right_rows],
                            prev_subspace,
                        )
                if is_close.any():
                    yield left_rows, right_rows, is_close

    def cells(
        self, points: np.ndarray, num_bisections: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign one subspace's points to a grid bisected ``num_bisections`` times, returning ``(row, cell, is_home)``.

        Each point has one home cell and is replicated to every higher-numbered cell within the distance limit, so a
        close pair is compared exactly once.
        """
        distribution = NormalDist(0, SCALE / math.sqrt(self.count * self.width))
        rows = np.arange(len(points))
        home_cells = np.zeros(len(points), np.int64)
        cells = home_cells.copy()
        distances = np.zeros(len(points))
        for axis in range(min(self.width, num_bisections)):
            num_bins = 1 << min(
                math.ceil((num_bisections - axis) / self.width), MAX_HALVINGS
            )
            bin_edges = np.array(
                [
                    -np.inf,
                    *(distribution.inv_cdf(i / num_bins) for i in range(1, num_bins)),
                    np.inf,
                ]
            )
            home_cells = home_cells * num_bins + np.searchsorted(
                bin_edges[1:-1], points[:, axis]
            )
            value = points[rows, axis, None]
            bin_distances = distances[:, None] + np.square(
                value - np.clip(value, bin_edges[:-1], bin_edges[1:])
            )
            row_idx, bin_idx = np.nonzero(bin_distances <= self.budget)
            rows = rows[row_idx]
            cells = cells[row_idx] * num_bins + bin_idx
            distances = bin_distances[row_idx, bin_idx]
        is_home_or_later = cells >= home_cells[rows]
        return (
            rows[is_home_or_later],
            cells[is_home_or_later],
            (cells == home_cells[rows])[is_home_or_later],
        )
