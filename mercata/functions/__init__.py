"""Column expressions shared by the reports: month indexes, safe casts, recodes."""

from mercata.functions.columns import (month_index, null_safe_join_condition, region_label,
                                       safe_int, sharer_label)

__all__ = ["month_index", "null_safe_join_condition", "region_label", "safe_int", "sharer_label"]
