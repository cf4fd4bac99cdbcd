"""Nearest-neighbour search by Euclidean distance, without an all-pairs comparison."""

from ebbwatch.operators.neighbours.blocks import as_matrix
from ebbwatch.operators.neighbours.cells import Layout
from ebbwatch.operators.neighbours.embedding import Embedding
from ebbwatch.operators.neighbours.search import (
    APPROXIMATE,
    EXACT,
    N_NEIGHBOURS,
    NeighbourSearch,
)

__all__ = [
    "APPROXIMATE",
    "EXACT",
    "N_NEIGHBOURS",
    "Embedding",
    "Layout",
    "NeighbourSearch",
    "as_matrix",
]
