"""Column-level helpers: cleaning, strict parsing, safe division, keyed draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by trim_space: the characters Java's \s matches.
WHITESPACE = " \t\n\x0b\f\r"
_UNIT_BITS = 53  # a double holds 53 bits of mantissa, so draws are exact multiples of 2^-53


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (a character-set trim, no regex)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(WHITESPACE))


def clean_label(c: Column | str) -> Column:
    """Trim white space, lower-case, and map empty labels to NULL."""
    trimmed = F.lower(trim_space(c))
    return F.when(trimmed != "", trimmed)


def strict_date(c: Column | str) -> Column:
    """Parse text written exactly ``yyyy-MM-dd`` into a DATE; anything else is NULL.

    The cast rejects impossible days such as 2020-02-30.  It would take single digits,
    padding and a time too; with the dashes and the last digit in place there is no room
    for them.  Regular expressions and date patterns take several times as long.
    """
    col = F.col(c) if isinstance(c, str) else c
    dashes = (F.substring(col, 5, 1) == "-") & (F.substring(col, 8, 1) == "-")
    exact = (F.length(col) == 10) & dashes & F.substring(col, 10, 1).between("0", "9")
    return F.when(exact, col.try_cast("date"))


def strict_timestamp_ntz(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to six digits.

    The result is a TIMESTAMP_NTZ (local time, no zone shift); text in any other
    layout or naming an impossible time gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    pattern = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
    return F.when(col.rlike(pattern), col.try_cast("timestamp_ntz"))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL (never raises under ANSI)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_clean(c: Column) -> Column:
    """Write negative zero as 0 (``-0.0 == 0`` is true, so the branch catches it)."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def keyed_uniform(seed: int, *keys: Column | str) -> Column:
    """A U[0, 1) draw fixed by ``seed`` and the key columns alone.

    The value comes from ``xxhash64`` of the seed and keys, so it does not depend
    on partitioning, task retries or row order: a re-run, a re-partition or a
    lost executor reproduces the same draw for the same key.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    mask = F.lit((1 << _UNIT_BITS) - 1).cast("long")
    return h.bitwiseAND(mask).cast("double") / F.lit(float(1 << _UNIT_BITS))


def grid_index_below(x: Column, steps: int = 100, inclusive: bool = False) -> Column:
    """Number of grid points ``i / steps`` (i = 0 .. steps - 1) below ``x``.

    Points equal to ``x`` count only when ``inclusive`` is true.
    Grid points are compared as the doubles ``i / steps``, so the answer matches a
    brute-force comparison against every point; the ``ceil`` estimate is
    corrected by one in either direction where rounding of ``x * steps`` could
    place it on the wrong side of a point.
    """
    n = F.lit(steps)
    est = F.least(F.greatest(F.ceil(x * steps).cast("int"), F.lit(0)), n)

    def below(point: Column) -> Column:
        return point <= x if inclusive else point < x

    down = (est > 0) & ~below((est - 1).cast("double") / float(steps))
    up = (est < n) & below(est.cast("double") / float(steps))
    return (
        F.when(x.isNull(), F.lit(None).cast("int"))
        .when(down, est - 1)
        .when(up, est + 1)
        .otherwise(est)
    )
