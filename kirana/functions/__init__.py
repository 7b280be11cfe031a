"""Column expressions shared by the operators; all are Spark SQL built-ins."""

from kirana.functions.numeric import rounded_percent, rounded_ratio, round_money, to_money
from kirana.functions.temporal import (
    calendar_columns, date_spine, fiscal_year, parse_date, parse_timestamp,
)
from kirana.functions.text import full_name, title_case

__all__ = [
    "calendar_columns", "date_spine", "fiscal_year", "full_name", "parse_date",
    "parse_timestamp", "round_money", "rounded_percent", "rounded_ratio", "title_case",
    "to_money",
]
