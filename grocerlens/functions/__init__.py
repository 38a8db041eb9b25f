"""Column expressions shared by the operators: exact decimals, ordering, calendar and text folding."""
from grocerlens.functions.numeric import (
    dec,
    discount_tier,
    exact_ratio,
    profit_margin,
    rounded,
    rounded_mean,
    rounded_sum,
)
from grocerlens.functions.ordering import by_key, largest, smallest, top_k

__all__ = [
    "by_key",
    "dec",
    "discount_tier",
    "exact_ratio",
    "largest",
    "profit_margin",
    "rounded",
    "rounded_mean",
    "rounded_sum",
    "smallest",
    "top_k",
]
