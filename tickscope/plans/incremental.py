"""Incremental maintenance of the bar and feature tables.

``merge_late_ticks``: bars are built from the ticks that arrived by a cutoff;
ticks arriving later are merged in by (symbol, session, ts), and the merged
table equals a full rebuild exactly. Stored quote bars keep the time of each
field, so late quotes are merged without the old ones. A resent trade can only
be told from a new one beside the trades of its bar, so trade bars that
received a late tick are recomputed from all their ticks.
Bar tables are partitioned by session and series, and only the partitions
holding touched bars are rewritten.

``rebuild_session``: recompute one session's features from all of its ticks
and replace just that session's partition of the features table. Sessions
are separate series, so no other session can change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.columns import MICROS_PER_DAY, bar_start
from tickscope.operators.bars import QUOTE_BAR_FIELDS, TRADE_BAR_FIELDS, merged_quote_bars, timed_quote_bars, trade_bars
from tickscope.plans.market import build_features
from tickscope.sources.datasets import is_committed, matching, read_as, stage, write_dataset
from tickscope.sources.ticks import with_series

BAR_KEYS = ["symbol", "session", "ts"]
BAR_PARTITIONS = ["session", "series"]


def with_series_folder(rows: DataFrame) -> DataFrame:
    """Add ``series``, which names the folder of a row's symbol.

    The symbol stays a column beside it: as the name of a folder, an empty symbol reads back as a missing one.
    """
    return rows.withColumn("series", F.coalesce(F.concat(F.lit("symbol "), "symbol"), F.lit("no symbol")))


def touched_bars(late_ticks: DataFrame) -> DataFrame:
    """Symbol, session and second of every bar that the ticks belong to."""
    return with_series(late_ticks).select("symbol", "session", bar_start("timestamp", 1).alias("ts")).distinct()


def ticks_of(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Those of ``ticks`` that belong to ``bars``."""
    keyed = with_series(ticks).withColumn("_ts", bar_start("timestamp", 1))
    hit = matching(keyed, bars.withColumnRenamed("ts", "_ts"), ["symbol", "session", "_ts"])
    return hit.select(*ticks.columns)


def upsert(table_path: str, updates: DataFrame, keys: Sequence[str], partitions: Sequence[str], staging_path: str, combined: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the rows of ``updates`` (by ``keys``) in the table at ``table_path``, or begin the table with them.

    With ``combined``, rows are not replaced: it makes one row of those, old and new, that share their keys.

    Only the partitions that hold an updated row are read and rewritten; the first partition
    column must have few values, such as days. The new contents are completed at ``staging_path``
    first. A run that stops while it publishes them leaves the table without some partitions;
    repeated with the same staging path, it publishes the completed contents again instead of
    merging with the damaged table.
    """
    keys, partitions, merged_path = list(keys), list(partitions), f"{staging_path}/merged"
    spark = updates.sparkSession
    if not is_committed(spark, merged_path):
        merged = updates = stage(updates, f"{staging_path}/changed")
        if is_committed(spark, table_path):
            # Stated values keep the scan to their folders.
            values = [r[0] for r in updates.select(partitions[0]).distinct().collect()]
            current = read_as(updates, table_path).where(F.col(partitions[0]).isin(values))
            in_parts = matching(current, updates.select(*partitions).distinct(), partitions)
            merged = combined(in_parts.unionByName(updates)) if combined else matching(in_parts, updates, keys, "left_anti").unionByName(updates)
        write_dataset(merged, merged_path)  # read once, as a whole: rows go to their folders when they are published
    write_dataset(read_as(updates, merged_path).repartition(*partitions), table_path, partitions, if_exists="partitions")


def upsert_bars(table_path: str, updates: DataFrame, columns: list[str], staging_path: str) -> None:
    """Replace the rows of ``updates`` (by symbol, session, ts) in the bar table at ``table_path``."""
    upsert(table_path, with_series_folder(updates.select(*columns)), BAR_KEYS, BAR_PARTITIONS, staging_path)


def merge_quote_bars(table_path: str, bars: DataFrame, staging_path: str) -> None:
    """Merge timed quote ``bars`` of new ticks into the table at ``table_path``, whose old ticks are not needed."""
    upsert(table_path, with_series_folder(bars), BAR_KEYS, BAR_PARTITIONS, staging_path, lambda rows: with_series_folder(merged_quote_bars(rows)))


def merge_late_ticks(quote_ticks: DataFrame, trade_ticks: DataFrame, cutoff_us: int, work: str) -> DataFrame:
    """Build bars from ticks that arrived by ``cutoff_us``, merge the later ticks in, and
    return the merged quote bars (equal to quote bars over all ticks)."""
    late = F.col("local_timestamp") > int(cutoff_us)
    t_cols = BAR_KEYS + TRADE_BAR_FIELDS
    qpath, tpath = f"{work}/quote_bars", f"{work}/trade_bars"
    on_time = timed_quote_bars(quote_ticks.where(~late))
    write_dataset(with_series_folder(on_time), qpath, BAR_PARTITIONS)
    write_dataset(with_series_folder(trade_bars(trade_ticks.where(~late)).select(*t_cols)), tpath, BAR_PARTITIONS)

    merge_quote_bars(qpath, timed_quote_bars(quote_ticks.where(late)), f"{work}/staging/quote_bars")
    t_updates = trade_bars(ticks_of(trade_ticks, touched_bars(trade_ticks.where(late)))).select(*t_cols)
    upsert_bars(tpath, t_updates, t_cols, f"{work}/staging/trade_bars")
    return read_as(on_time, qpath).select(*BAR_KEYS, *QUOTE_BAR_FIELDS)


def session_bounds_us(session_date) -> tuple[int, int]:
    """[start, end) of a UTC session in epoch microseconds."""
    import datetime as _dt

    day = _dt.date.fromisoformat(str(session_date))
    start = (day - _dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    return start, start + MICROS_PER_DAY


def session_features(quote_ticks: DataFrame, trade_ticks: DataFrame, session_date) -> DataFrame:
    """The features of ``session_date`` alone.

    The session is selected with a range on the exchange timestamp, which the
    Parquet scan prunes with row-group statistics.
    """
    lo, hi = session_bounds_us(session_date)
    in_session = (F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi))
    return build_features(quote_ticks.where(in_session), trade_ticks.where(in_session))


def rebuild_session(quote_ticks: DataFrame, trade_ticks: DataFrame, session_date, features_path: str) -> DataFrame:
    """Recompute the features of ``session_date`` and overwrite only that partition."""
    feats = session_features(quote_ticks, trade_ticks, session_date)
    write_dataset(feats, features_path, ["session"], if_exists="partitions")
    return read_as(feats, features_path).where(F.col("session") == F.to_date(F.lit(str(session_date))))
