"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never call Python
per row. None of them depends on the session time zone: instants are built
from epoch microseconds and days from integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Base name of a vendor tick file: <venue>_<feed>_<YYYY-MM-DD>_<symbol>.<shard>.csv[.gz]
# The symbol is the token between the date and the shard number, if there is one.
FILE_SYMBOL_PATTERN = r"_\d{4}-\d{2}-\d{2}_([^/]+?)(?:\.\d+)?\.csv(\.gz)?$"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_symbol(source_file: str | Column = "source_file") -> Column:
    """Symbol token of a tick file's base name, NULL when the name has none."""
    token = F.regexp_extract(col_or(source_file), FILE_SYMBOL_PATTERN, 1)
    return F.when(token != "", token)


def resolved_symbol(symbol: str | Column = "symbol", source_file: str | Column = "source_file") -> Column:
    """The row's symbol column, or the file-name symbol where the column is NULL."""
    return F.coalesce(col_or(symbol), file_symbol(source_file))


def utc_session(epoch_us: str | Column = "timestamp") -> Column:
    """UTC calendar date of an epoch-microsecond instant (floor, also before 1970)."""
    us = col_or(epoch_us)
    day = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def bar_start_us(epoch_us: str | Column, bar_seconds: int) -> Column:
    """Start of the bar holding ``epoch_us``: bars are closed on the left."""
    width = int(bar_seconds) * MICROS_PER_SECOND
    if width <= 0:
        raise ValueError("bar_seconds must be positive")
    us = col_or(epoch_us)
    return us - F.pmod(us, F.lit(width))


def bar_start(epoch_us: str | Column, bar_seconds: int) -> Column:
    """Bar start as a timestamp (a UTC instant)."""
    return F.timestamp_micros(bar_start_us(epoch_us, bar_seconds))


def midpoint(bid: str | Column, ask: str | Column) -> Column:
    """(bid + ask) / 2, NULL when either price is NULL. Crossed books are kept."""
    return (col_or(bid) + col_or(ask)) / F.lit(2.0)


def spread(bid: str | Column, ask: str | Column) -> Column:
    return col_or(ask) - col_or(bid)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(col_or(num), col_or(den))


def side_sign(side: str | Column = "side") -> Column:
    """+1 for exactly 'buy', -1 for exactly 'sell', otherwise NULL (case-sensitive)."""
    s = col_or(side)
    return F.when(s == "buy", F.lit(1)).when(s == "sell", F.lit(-1))


def normalized_side(side: str | Column = "side") -> Column:
    """Side without surrounding white space of any kind, upper-cased, for order validation."""
    return F.upper(F.regexp_replace(col_or(side), r"^\s+|\s+$", ""))


def log_return(cur: Column, prev: Column) -> Column:
    """ln(cur) - ln(prev), NULL when either is NULL or not positive."""
    return F.when((cur > 0) & (prev > 0), F.log(cur) - F.log(prev))


def joint_deviation(a: tuple[str, str, str], b: tuple[str, str, str]) -> Column:
    """The sample standard deviation of two sets of values together, each given by its count, mean and deviation.

    NULL with fewer than two values. A missing set counts as an empty one.
    """
    (n_a, mean_a, sd_a), (n_b, mean_b, sd_b) = ([F.col(c) for c in x] for x in (a, b))
    squares = lambda n, sd: F.coalesce(sd * sd * (n - 1), F.lit(0.0))  # a single value has no deviation
    apart = (mean_a - mean_b) * (mean_a - mean_b) * n_a * ratio(n_b, n_a + n_b)
    both = F.sqrt(ratio(squares(n_a, sd_a) + squares(n_b, sd_b) + apart, n_a + n_b - 1))
    return F.when(F.coalesce(n_b, F.lit(0)) == 0, sd_a).when(F.coalesce(n_a, F.lit(0)) == 0, sd_b).otherwise(both)


def passive_draw(order_id: str | Column, step: str | Column, seed: int = 0) -> Column:
    """Shared uniform draw in [0, 1) for an order step.

    The first 8 hex digits of MD5('<seed>:<order_id>:<step>') read as an
    unsigned 32-bit integer, divided by 2^32. It is a pure function of the
    order and step, so every policy sees the same draw and a rerun reproduces it.
    """
    text = F.concat_ws(":", F.lit(str(seed)), col_or(order_id).cast("string"), col_or(step).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(4294967296.0)


def latest_known(value: str | Column, *order: str | Column) -> Column:
    """The greatest (order..., value) among rows where value is non-NULL, as a struct ``k0``, ``k1``, ..., ``v``.

    ``max`` of a struct is exact for every tie rule and combines map-side before
    the shuffle. NULL when no row has a value.
    """
    v = col_or(value)
    fields = [col_or(c).alias(f"k{i}") for i, c in enumerate(order)] + [v.alias("v")]
    return F.max(F.when(v.isNotNull(), F.struct(*fields)))
