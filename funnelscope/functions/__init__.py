"""Column expressions and scalar helpers shared by the analyses."""

from funnelscope.functions.columns import (
    clean_label,
    grid_index_below,
    keyed_uniform,
    safe_div,
    strict_date,
    strict_timestamp_ntz,
    zero_clean,
)
from funnelscope.functions.stats import (
    normal_quantile,
    normal_two_sided_p,
    normal_upper_tail,
    student_t_quantile,
)

__all__ = [
    "clean_label",
    "grid_index_below",
    "keyed_uniform",
    "safe_div",
    "strict_date",
    "strict_timestamp_ntz",
    "zero_clean",
    "normal_quantile",
    "normal_two_sided_p",
    "normal_upper_tail",
    "student_t_quantile",
]
