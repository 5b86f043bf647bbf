"""Generic DataFrame operators the warehouse is composed from."""

from redress.operators.joins import lookup_join, materialize, sized_broadcast
from redress.operators.densify import densify, explode_range, spine
from redress.operators.aggregates import pivot_counts, rows_to_checks, unpivot_counts
from redress.operators.ranking import top_k, top_k_per_group

__all__ = [
    "lookup_join", "materialize", "sized_broadcast",
    "densify", "explode_range", "spine",
    "pivot_counts", "rows_to_checks", "unpivot_counts",
    "top_k", "top_k_per_group",
]
