"""Text helpers for names and country lists."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

HOME_COUNTRY = "United States"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_home_country(c: Column | str, home: str = HOME_COUNTRY) -> Column:
    """Remove every literal ``'<home>;'``; a trailing ``';<home>'`` is kept, as charted."""
    return F.replace(_col(c), F.lit(home + ";"), F.lit(""))


def short_name(c: Column | str, length: int = 5) -> Column:
    """The first ``length`` characters of a name (Unicode code points); null stays null."""
    return F.substring(_col(c), 1, length)


def split_countries(c: Column | str) -> Column:
    """The pieces of a ``;``-joined country list, trimmed of white space, empty pieces dropped."""
    pieces = F.transform(F.split(_col(c), ";"), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.filter(pieces, lambda p: p != F.lit(""))


def normalize_name(c: Column | str) -> Column:
    """NFC form, full Unicode upper case, outer white space removed, inner runs made one space.

    Names that normalize to nothing become null. Spark has no Unicode normalization of its
    own, so this is an Arrow-batched pandas helper; callers apply it to distinct names only.
    The function is built here so that it ships to the Python workers by value.
    """

    def normalize(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(name):
            if name is None:
                return None
            folded = " ".join(unicodedata.normalize("NFC", name).upper().split())
            return folded or None

        return names.map(one)

    return F.pandas_udf(normalize, StringType())(_col(c))
