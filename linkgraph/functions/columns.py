"""Column expressions shared by the operators.

Everything here is a built-in Spark expression except :func:`title_normal_form`,
which needs Unicode NFC normalisation that Spark SQL lacks and so runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# The two link-edit actions the change log may carry, spelled exactly.
VALID_ACTIONS = ("insert", "delete")


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_or_name(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour that contains a timestamp."""
    micros = F.unix_micros(col_or_name(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def is_valid_change(action: Column | str = "action", pl_from: Column | str = "pl_from") -> Column:
    """True for a change the link state may apply; never NULL."""
    ok = col_or_name(action).isin(*VALID_ACTIONS) & col_or_name(pl_from).isNotNull()
    return F.coalesce(ok, F.lit(False))


def _normal_form_udf():
    """The pandas UDF, built in a closure so that it ships to workers by value."""

    def normal_form(titles: pd.Series) -> pd.Series:
        import unicodedata

        def one(title: str) -> str:
            text = unicodedata.normalize("NFC", title).replace(" ", "_").strip("_")
            return text[:1].upper() + text[1:]

        return titles.map(one, na_action="ignore")

    return F.pandas_udf(normal_form, StringType())


def title_normal_form(title: Column | str) -> Column:
    """Title spelling as the wiki would store it.

    Unicode NFC, spaces as underscores, no leading or trailing underscores,
    first character upper-cased.
    """
    return _normal_form_udf()(col_or_name(title))
