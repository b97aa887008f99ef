"""Column expressions shared by the operators: date text, strings, rule lists, ids."""

from hostelry.functions.columns import (
    as_of_literal,
    at_midnight,
    byte_length,
    empty_as_null,
    full_name,
    like,
    missing,
    parse_date_text,
    rule_list,
    violated,
)

__all__ = [
    "as_of_literal",
    "at_midnight",
    "byte_length",
    "empty_as_null",
    "full_name",
    "like",
    "missing",
    "parse_date_text",
    "rule_list",
    "violated",
]
