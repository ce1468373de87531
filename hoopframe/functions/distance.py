"""Weighted squared Euclidean distance between career feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from hoopframe.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class DistanceTerm:
    """One term of a distance: ``weight * (scale * difference in column) ** 2``."""

    column: str
    weight: float
    scale: float = 1.0

    def __post_init__(self) -> None:
        if self.weight <= 0 or self.scale <= 0:
            raise ValueError(f"The weight and scale of {self.column} must be positive.")


@dataclass(frozen=True)
class Distance:
    """A sum of distance terms.

    The Spark and NumPy implementations apply the same operations in the same order, so results are bit-identical.
    """

    axes: tuple[DistanceTerm, ...]

    @property
    def columns(self) -> list[str]:
        return [axis.column for axis in self.axes]

    @property
    def stretch(self) -> np.ndarray:
        """Per-column scale factors that reduce this distance to squared Euclidean distance."""
        return np.array([axis.scale * axis.weight**0.5 for axis in self.axes])

    def between(self, left: str, right: str | Sequence[float]) -> Column:
        """Return the distance from a struct column to another struct column or a constant vector."""
        terms = []
        for index, axis in enumerate(self.axes):
            right_value = (
                f"{right}.{axis.column}"
                if isinstance(right, str)
                else f"{right[index]}D"
            )
            scaling = f" * {axis.scale}D" if axis.scale != 1 else ""
            terms.append(
                f"pow(({left}.{axis.column} - {right_value}){scaling}, 2) * {axis.weight}D"
            )
        return expr(" + ".join(terms))

    def measure(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute distances between two broadcastable arrays of points, with features in the last dimension."""
        total = 0.0
        for index, axis in enumerate(self.axes):
            diff = left[..., index] - right[..., index]
            if axis.scale != 1:
                diff *= axis.scale
            diff *= diff
            diff *= axis.weight
            total += diff
        return total


# Career averages used as player features, with their weights in the similarity score.
CAREER_DISTANCE = Distance(
    (
        DistanceTerm("pts", 1.0),
        DistanceTerm("trb", 1.5),
        DistanceTerm("ast", 1.5),
        DistanceTerm("stl", 2.0),
        DistanceTerm("blk", 2.0),
        DistanceTerm("ts_pct", 0.5, scale=100.0),
        DistanceTerm("per", 3.0),
    )
)
FEATURES = tuple(CAREER_DISTANCE.columns)
