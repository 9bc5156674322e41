"""Column expressions: pure, JVM-side building blocks with no DataFrame of their own."""

from examforge.functions.codes import any_flag, code_compare, to_code
from examforge.functions.scores import parse_score_decimal, parse_score_double, row_mean
from examforge.functions.text import blank_to_null, null_to_blank, remove_newlines, sentinel_to_null, trim_spaces
from examforge.functions.ratios import percentage, safe_mean, value_when

__all__ = [
    "any_flag",
    "blank_to_null",
    "code_compare",
    "null_to_blank",
    "parse_score_decimal",
    "parse_score_double",
    "percentage",
    "remove_newlines",
    "row_mean",
    "safe_mean",
    "sentinel_to_null",
    "to_code",
    "trim_spaces",
    "value_when",
]
