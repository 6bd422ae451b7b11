"""Column expressions and catalog functions used by the silver and gold jobs."""

from strata.functions.text import email_domain, full_name
from strata.functions.times import order_year, parse_order_time, quarter_start_after

__all__ = [
    "email_domain",
    "full_name",
    "parse_order_time",
    "order_year",
    "quarter_start_after",
]
