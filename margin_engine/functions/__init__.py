"""Column rules used across the jobs; all are native Spark expressions.

The rules take column names and build each expression from Spark SQL text.
"""
from margin_engine.functions.months import (
    base_name,
    is_period_label,
    month_from_filename,
    month_number,
    parse_period,
    period_label,
)
from margin_engine.functions.text import (
    blank_to_null,
    code_text,
    code_to_long,
    customer_code,
    integer_text,
    item_key,
    lenient_number,
    parse_date,
    plain_number,
    strip_ws,
    sum_columns,
    supplier_code,
)

__all__ = [
    
    
    "base_name", "is_period_label", "month_from_filename", "month_number", "parse_period", "period_label",
    "blank_to_null", "code_text", "code_to_long", "customer_code", "integer_text", "item_key",
    "lenient_number", "parse_date", "plain_number", "strip_ws", "sum_columns", "supplier_code",
]
