"""Column expressions used across jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankforge import config as C


def has_any_bit(col: Column | str, mask: int) -> Column:
    """True when ``col`` has at least one bit of ``mask`` set (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.bitwiseAND(F.lit(mask).cast("bigint")) != 0


def has_all_bits(col: Column | str, mask: int) -> Column:
    """True when ``col`` has every bit of ``mask`` set."""
    c = F.col(col) if isinstance(col, str) else col
    return c.bitwiseAND(F.lit(mask).cast("bigint")) == mask


def is_public(privileges: Column | str = "privileges") -> Column:
    """Public, i.e. unrestricted, account."""
    return has_any_bit(privileges, C.PRIV_PUBLIC)


def clear_bits(col: Column | str, mask: int) -> Column:
    """``col`` with the bits of ``mask`` cleared."""
    c = F.col(col) if isinstance(col, str) else col
    return c.bitwiseAND(F.lit(~mask).cast("bigint"))


def since(col: Column | str, as_of: int, seconds: int) -> Column:
    """Strict trailing window without upper bound: ``col > as_of - seconds``."""
    c = F.col(col) if isinstance(col, str) else col
    return c > F.lit(as_of - seconds).cast("bigint")


def is_active(latest_pp_awarded: Column | str, as_of: int) -> Column:
    """Activity within the 60-day window; NULL activity is never active."""
    return F.coalesce(since(latest_pp_awarded, as_of, C.ACTIVITY_WINDOW), F.lit(False))


def board_country(country: Column | str = "country") -> Column:
    """Country scope of a board: the lower-cased code, ``xx`` when unknown."""
    c = F.col(country) if isinstance(country, str) else country
    return F.coalesce(F.lower(c), F.lit(C.UNKNOWN_COUNTRY))


def list_country(country: Column | str = "country") -> Column:
    """Upper-cased code of a country that may appear in the country list, else NULL.

    A listable code is exactly two bytes in UTF-8 and not ``XX`` in any case.
    """
    c = F.col(country) if isinstance(country, str) else country
    upper = F.upper(c)
    ok = (F.octet_length(c) == 2) & (upper != F.lit(C.UNKNOWN_COUNTRY.upper()))
    return F.when(ok, upper)


def is_due(frozen: Column | str, as_of: int) -> Column:
    """A freeze timer that has run out at ``as_of`` (deadline inclusive)."""
    c = F.col(frozen) if isinstance(frozen, str) else frozen
    pending = ~c.isin(C.FROZEN_NONE, C.FROZEN_NO_TIMER)
    return F.coalesce(pending & (c <= F.lit(as_of).cast("bigint")), F.lit(False))


def round_half_even(col: Column | str) -> Column:
    """Round to an integer, halves to even, as a BIGINT."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, 0).cast("bigint")


def user_id_text_desc(col: Column | str = "user_id") -> Column:
    """Tie-breaker of leaderboard order: the id compared as decimal text, descending."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string").desc()


def iso_utc(col: Column | str) -> Column:
    """Unix seconds as ISO-8601 UTC text, e.g. ``2024-01-31T00:00:00+00:00``.

    Computed from day and second-of-day arithmetic, so the result does not
    depend on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    days = F.floor(c / F.lit(C.DAY))
    secs = c - days * F.lit(C.DAY)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(secs % 3600 / 60)),
        F.lit(":"),
        two(secs % 60),
        F.lit("+00:00"),
    )
