"""MySQL-style ``DATE_FORMAT`` patterns as Spark column expressions.

Billing extracts are reported per calendar period named by a MySQL pattern
such as ``%Y-%m``. The pattern is translated once, on the driver, into a
concatenation of built-in date expressions, so the formatting runs inside
generated code on the executors. Spark's own pattern letters cannot express
MySQL's week numbers, which are computed arithmetically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.times import utc_date


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _ordinal_suffix(day: Column) -> Column:
    teen = F.pmod(day, F.lit(100)).between(11, 13)
    last = F.pmod(day, F.lit(10))
    return (
        F.when(teen, F.lit("th"))
        .when(last == 1, F.lit("st"))
        .when(last == 2, F.lit("nd"))
        .when(last == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def mysql_date_format(seconds: Column, pattern: str) -> Column:
    """Format epoch seconds (UTC) with a MySQL ``DATE_FORMAT`` pattern.

    Supported specifiers: ``%Y %y %M %b %m %c %d %e %j %W %a %H %k %h %I %l
    %i %S %s %p %r %T %D %w %U %u %%``. Any other ``%x`` gives ``x``, as
    MySQL does. NULL seconds give NULL.
    """
    d = utc_date(seconds)
    sod = F.pmod(seconds, F.lit(86400))
    hour = F.floor(sod / 3600)
    minute = F.floor(F.pmod(sod, F.lit(3600)) / 60)
    second = F.pmod(sod, F.lit(60))
    hour12 = F.pmod(hour + 11, F.lit(12)) + 1
    am_pm = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    dow_sunday1 = F.dayofweek(d)  # 1 = Sunday .. 7 = Saturday
    dow_monday0 = F.weekday(d)  # 0 = Monday .. 6 = Sunday
    doy = F.dayofyear(d)

    def spec(ch: str) -> Column:
        if ch == "Y":
            return F.lpad(F.year(d).cast("string"), 4, "0")
        if ch == "y":
            return _two(F.pmod(F.year(d), F.lit(100)))
        if ch == "M":
            return F.date_format(d, "MMMM")
        if ch == "b":
            return F.date_format(d, "MMM")
        if ch == "m":
            return _two(F.month(d))
        if ch == "c":
            return F.month(d).cast("string")
        if ch == "d":
            return _two(F.dayofmonth(d))
        if ch == "e":
            return F.dayofmonth(d).cast("string")
        if ch == "j":
            return F.lpad(doy.cast("string"), 3, "0")
        if ch == "W":
            return F.date_format(d, "EEEE")
        if ch == "a":
            return F.date_format(d, "EEE")
        if ch == "H":
            return _two(hour)
        if ch == "k":
            return hour.cast("string")
        if ch in ("h", "I"):
            return _two(hour12)
        if ch == "l":
            return hour12.cast("string")
        if ch == "i":
            return _two(minute)
        if ch in ("S", "s"):
            return _two(second)
        if ch == "p":
            return am_pm
        if ch == "r":
            return F.concat(_two(hour12), F.lit(":"), _two(minute), F.lit(":"), _two(second), F.lit(" "), am_pm)
        if ch == "T":
            return F.concat(_two(hour), F.lit(":"), _two(minute), F.lit(":"), _two(second))
        if ch == "D":
            day = F.dayofmonth(d)
            return F.concat(day.cast("string"), _ordinal_suffix(day))
        if ch == "w":
            return (dow_sunday1 - 1).cast("string")
        if ch == "U":
            # weeks starting on Sunday; days before the year's first Sunday are week 0
            return _two(F.floor((doy + 7 - dow_sunday1) / 7))
        if ch == "u":
            # weeks starting on Monday; week 1 is the first with four or more days
            return _two(F.floor((doy - dow_monday0 + 9) / 7))
        return F.lit(ch)

    pieces: list[Column] = []
    literal = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%" and i + 1 < len(pattern):
            if literal:
                pieces.append(F.lit("".join(literal)))
                literal = []
            pieces.append(spec(pattern[i + 1]))
            i += 2
            continue
        literal.append(ch)
        i += 1
    if literal:
        pieces.append(F.lit("".join(literal)))
    if not pieces:
        return F.when(seconds.isNotNull(), F.lit(""))
    return F.when(seconds.isNotNull(), F.concat(*pieces))
