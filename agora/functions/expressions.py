"""Column expressions shared by the jobs. All are native Spark expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_key(ts: Column | str) -> Column:
    """Day of the month (1..31) of a timestamp; month and year are ignored."""
    return F.dayofmonth(ts).cast("bigint")


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a zone-free timestamp."""
    return F.to_date(ts)


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free timestamp on its own clock, whatever the session's time zone."""
    minutes = (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    second = F.extract(F.lit("SECOND"), F.col(ts) if isinstance(ts, str) else ts)
    return minutes * F.lit(60_000_000) + (second * F.lit(1_000_000)).cast("bigint")


def guarded_pct(num: Column, den: Column) -> Column:
    """``num / max(den, 1) * 100`` in double arithmetic, dividing first."""
    return (num.cast("double") / F.greatest(den, F.lit(1)).cast("double")) * F.lit(100.0)


def round_tenth_exact(x: Column) -> Column:
    """Round to one decimal on the double's exact binary value, exact ties to even.

    Java's DecimalFormat rounds the exact binary expansion half-even, which is what
    correctly rounded decimal printing does; ``round``/``bround`` round a shortened decimal.
    """
    return F.call_function("format_number", x, F.lit("0.0")).cast("double")


def round_tenth_scaled(x: Column) -> Column:
    """Round as ``rint(x * 10) / 10``: scale, round halves to even, scale back."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def day_start(year: int | Column, month: int | Column, day: int | Column) -> Column:
    """Midnight of a calendar day as a zone-free timestamp."""
    parts = [v if isinstance(v, Column) else F.lit(v) for v in (year, month, day)]
    return F.make_date(*parts).cast("timestamp_ntz")


def seeded_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A 60-bit non-negative integer that depends only on the seed, a purpose tag and the keys.

    Unlike ``rand(seed)`` it does not change with the partitioning, so generated data and
    samples are the same however the input is split.
    """
    parts = [F.lit(str(seed)), F.lit(purpose)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_unit(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) from :func:`seeded_hash`."""
    return seeded_hash(seed, purpose, *keys).cast("double") / F.lit(float(16**15))


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(text).cast("bigint")


# White space as the text checks define it: space, tab, newline, carriage return.
WHITE_SPACE_CHARS = " \t\n\r"
WHITE_SPACE = r"[ \t\n\r]"


def simple_lower(text: Column | str) -> Column:
    """Unicode simple lowercase mapping, one code point at a time.

    Spark's ``lower`` applies the full mapping, which differs from the simple one only for
    dotted capital I (to two code points) and capital sigma (context-dependent final form).
    """
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def strip_space(text: Column | str) -> Column:
    """Remove white space at both ends, in one linear pass (``trim`` with the white-space set)."""
    return F.trim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE_CHARS))


def squash_space(text: Column | str) -> Column:
    """Lowercase, turn each run of white space into one space and trim both ends."""
    return strip_space(F.regexp_replace(simple_lower(text), f"{WHITE_SPACE}+", " "))
