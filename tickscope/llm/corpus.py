"""Reading the corpus tables and the folds that separate learning from held-out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.sources.datasets import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, 0 to ``folds`` - 1: CRC-32 of its id written in decimal. Null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def columns_of(docs: DataFrame) -> list[Column]:
    """All columns of ``docs``, whatever signs are in their names."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as the empty one; whatever else the table carries is left behind."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps neither recompute it nor lose it with an executor."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled_ids(candidates: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` of the candidates, chosen by a hash of ``doc_id``, so that reruns choose the same ones."""
    return candidates.orderBy(F.xxhash64(F.col("doc_id"), F.lit(17)), "doc_id").limit(rows)


def fitting(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` marked to be sent to every task if it has at most ``rows`` rows; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def with_sum_before(df: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """``df`` with column ``name``: the sum of ``amount`` over all rows that come earlier in ``order``.

    Sorted ranges of rows are summed up apart and then counted on from each other, so no task sees more than a range.
    """
    ranges = staged(df.repartitionByRange(*order).withColumns({"_range": F.spark_partition_id(), "_amount": amount.cast("long")}), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    starts = ranges.groupBy("_range").agg(F.sum("_amount").alias("all")).select("_range", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("_start"))
    within = F.sum("_amount").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return ranges.join(starts, "_range").withColumn(name, F.col("_start") + F.coalesce(within, F.lit(0))).select(*df.columns, name)
