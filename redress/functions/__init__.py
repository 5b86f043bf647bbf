"""Column expressions shared by the warehouse.

Every function here returns a ``Column`` built from built-in Spark functions,
so it stays inside whole-stage code generation.
"""

from redress.functions.text import (SPACE_CHARS, clean_text, normalize_state,
                                    normalized_name, strip_spaces)
from redress.functions.dates import (days_between, is_weekend, month_start,
                                     quarter_start, utc_date, year_month)
from redress.functions.keys import surrogate_key
from redress.functions.measures import (per_capita, percent_of,
                                        round_half_away, share_of, sum_where)

__all__ = [
    "SPACE_CHARS", "clean_text", "normalize_state", "normalized_name", "strip_spaces",
    "days_between", "is_weekend", "month_start", "quarter_start", "utc_date", "year_month",
    "surrogate_key", "per_capita", "percent_of", "round_half_away",
    "share_of", "sum_where",
]
