"""Generic DataFrame operators the analyses are made of."""

from cinestat.operators.grouping import (
    top_n_per_group, top_ties_per_group, share_of_groups, distinct_pairs,
    numbered, percent_rank_by_range,
)
from cinestat.operators.skew import salted_join, tasks_for

__all__ = [
    "top_n_per_group", "top_ties_per_group", "share_of_groups",
    "distinct_pairs", "numbered", "percent_rank_by_range", "salted_join", "tasks_for",
]
