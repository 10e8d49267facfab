"""Column expressions shared by the operators.

All are Spark built-ins evaluated in the JVM, except ``fold_name`` (full Unicode case folding),
which runs on Arrow batches in Python and is applied to distinct names only.
"""

from casemetrics.functions.dates import utc_day, utc_midnight_after, week_start
from casemetrics.functions.numeric import exact_mean, ratio, safe_divide
from casemetrics.functions.text import fold_name, name_keys, parse_long, split_field, strip_cr

__all__ = [
    "exact_mean",
    "fold_name",
    "name_keys",
    "parse_long",
    "ratio",
    "safe_divide",
    "split_field",
    "strip_cr",
    "utc_day",
    "utc_midnight_after",
    "week_start",
]
