"""Rows of a stream, stored so that whatever a batch touches can be computed anew from all of them.

No late row is ever dropped, and the stream keeps no state that would grow with its running time:
what it has seen is in the store, in folders by a column that keeps each look-up to a few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.sources.datasets import batch_name, read_as, write_dataset


def keep(batch: DataFrame, path: str, by: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store a micro-batch below ``path`` in folders by ``by``.

    Returns the batch's rows as stored, and all rows ever stored in the folders that it touched.
    A repeated batch replaces what it stored before.
    """
    name = batch_name(batch.sparkSession, batch_id)
    rows = batch.withColumn("batch", F.lit(name))
    write_dataset(rows.hint("rebalance", F.col(by)), path, [by, "batch"], if_exists="partitions")
    stored = read_as(rows, path)
    new = stored.where(F.col("batch") == name)
    touched = [r[0] for r in new.select(by).distinct().collect()]  # hours or days, not rows
    return new.drop("batch"), stored.where(F.col(by).isin(touched)).drop("batch")
