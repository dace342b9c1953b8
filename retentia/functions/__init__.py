"""Column expressions shared by the jobs (all JVM-side, inside codegen)."""

from retentia.functions.text import blank_to_null, canonical_country, clean_trim, label_or_unknown
from retentia.functions.dates import month_index, parse_date, ratio4, trimmed_date

__all__ = [
    "blank_to_null",
    "canonical_country",
    "clean_trim",
    "label_or_unknown",
    "month_index",
    "parse_date",
    "ratio4",
    "trimmed_date",
]
