"""Column expressions shared by the operators.

All of them are built from Spark's built-in functions, so they stay inside the
JVM and take part in whole-stage code generation.
"""

from meteolake.functions.dates import (
    add_calendar_parts, month_label, parse_export_date, parse_iso_date,
)
from meteolake.functions.numbers import (
    MEASURES, MEAN_SCALE, clamp, exact_mean, exact_sum, is_missing, midpoint, numeric_text, round_one_decimal,
    scaled_units,
)
from meteolake.functions.statistics import two_sided_p
