"""Column expressions shared by the operators.

All of them return ``pyspark.sql.Column`` objects built from Spark's built-in
functions, so they stay inside whole-stage code generation (or, for the title
case, inside the JVM's higher-order function evaluator) and never call back
into Python.
"""

from ordermart.functions.numbers import (
    MONEY,
    money,
    money_mean,
    money_sum,
    money_total,
    pct_of,
    ratio,
    rounded_pct,
)
from ordermart.functions.text import category_label, title_case
from ordermart.functions.time import (
    WEEKDAYS,
    day_span,
    first_by,
    half_label,
    month_label,
    parse_wallclock,
    weekday_name,
    weekday_rank,
)

__all__ = [
    "MONEY",
    "WEEKDAYS",
    "category_label",
    "day_span",
    "first_by",
    "half_label",
    "money",
    "money_mean",
    "money_sum",
    "money_total",
    "month_label",
    "parse_wallclock",
    "pct_of",
    "ratio",
    "rounded_pct",
    "title_case",
    "weekday_name",
    "weekday_rank",
]
