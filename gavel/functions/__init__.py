"""Column expressions shared by the operators."""

from gavel.functions.commands import (
    is_sell,
    normalized_action,
    used_commands,
)
from gavel.functions.scoring import (
    DEFAULT_WEIGHTS,
    attribute_points,
    points_expr,
    published_raw_expr,
    raw_points_expr,
    round_to_hundred,
    with_points,
)

__all__ = [
    "DEFAULT_WEIGHTS",
    "attribute_points",
    "is_sell",
    "normalized_action",
    "points_expr",
    "published_raw_expr",
    "raw_points_expr",
    "round_to_hundred",
    "used_commands",
    "with_points",
]
