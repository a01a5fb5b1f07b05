"""Column expressions: registry dates and name/country text."""

from knotwork.functions.dates import (
    CENTURY_PIVOT,
    MONTHS,
    days_between,
    is_malformed_date,
    parse_registry_date,
)
from knotwork.functions.text import (
    HOME_COUNTRY,
    normalize_name,
    short_name,
    split_countries,
    strip_home_country,
)

__all__ = [
    "CENTURY_PIVOT",
    "HOME_COUNTRY",
    "MONTHS",
    "days_between",
    "is_malformed_date",
    "normalize_name",
    "parse_registry_date",
    "short_name",
    "split_countries",
    "strip_home_country",
]
