"""Would a resting order have been filled? Judged by the trades that followed, and learned from recorded logs."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.columns import MICROS_PER_SECOND, ratio
from tickscope.operators.ticks import distinct_trades
from tickscope.sources.ticks import with_series

MODEL_INPUTS = ["predicted", "urgency_known", "urgency_seen", "spread_bps"]
LEAST_PROBABILITY = 0.001


def queue_fills(windows: DataFrame, trade_ticks: DataFrame, wait_seconds: int = 60) -> DataFrame:
    """Per order step: the quantity filled of one slice that joins the queue at the bid.

    Market sells at or below the bid, from the next second on and for ``wait_seconds``, first use up the
    size ahead in the queue. Each step is judged alone. NULL where the bid or its size is unknown.
    """
    sells = with_series(distinct_trades(trade_ticks)).where("side = 'sell' and price is not null")
    second = F.floor(F.col("timestamp") / MICROS_PER_SECOND)
    # Steps begin on whole seconds, so trades can be summed up by second before they meet the steps, minute by minute.
    sells = sells.groupBy("symbol", second.alias("second"), "price").agg(F.sum("amount").alias("amount")).withColumn("minute", F.floor(F.col("second") / 60))
    first = F.unix_seconds("ts") + 1
    minutes = F.explode(F.sequence(F.floor(F.col("first") / 60), F.floor((F.col("first") + wait_seconds - 1) / 60)))
    # Orders that rest at the same bid in the same second ask the same question, so it is answered once.
    queues = windows.where("best_bid is not null").select("symbol", "best_bid", first.alias("first")).distinct()
    waiting = queues.withColumn("minute", minutes)
    hit = waiting.join(sells, ["symbol", "minute"]).where((F.col("second") >= F.col("first")) & (F.col("second") < F.col("first") + wait_seconds) & (F.col("price") <= F.col("best_bid")))
    sold = hit.groupBy("symbol", "best_bid", "first").agg(F.sum("amount").alias("sold"))
    sold_qty, part = F.coalesce("sold", F.lit(0.0)), ratio("order_qty", F.col("horizon").cast("double"))
    reached = sold_qty - F.col("best_bid_sz")
    filled = F.when(reached < 1e-9, 0.0).otherwise(F.least(reached, part))
    return windows.withColumn("first", first).join(sold, ["symbol", "best_bid", "first"], "left").select(
        "order_id", "step", "ts", "best_bid", part.alias("slice_qty"), F.col("best_bid_sz").alias("queue_ahead"), sold_qty.alias("sold_qty"),
        F.when(F.col("best_bid").isNotNull() & F.col("best_bid_sz").isNotNull(), filled).alias("fill_qty"),
    )


def passive_decisions(fills: DataFrame) -> DataFrame:
    """The passive steps of recorded logs: what was known before the outcome, and ``filled``."""
    p = F.least(F.greatest(F.coalesce("p_fill_passive", F.lit(0.5)), F.lit(LEAST_PROBABILITY)), F.lit(1 - LEAST_PROBABILITY))
    return fills.where(F.col("action").isin("passive_fill", "passive_no_fill")).select(
        "fill_id", "order_id", "mode", (F.col("action") == "passive_fill").cast("int").alias("filled"),
        F.log(p / (1 - p)).alias("predicted"),
        F.col("urgency").isNotNull().cast("double").alias("urgency_known"), F.coalesce("urgency", F.lit(0.0)).alias("urgency_seen"),
        F.coalesce(F.try_divide(10_000 * (F.col("best_ask") - F.col("best_bid")), "mid"), F.lit(0.0)).alias("spread_bps"),
    )


def fit_fill_model(decisions: DataFrame) -> PipelineModel | None:
    """A logistic regression of ``filled``; None without decisions to learn from."""
    if decisions.isEmpty():
        return None
    learner = LogisticRegression(featuresCol="inputs", labelCol="filled", regParam=0.001, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=MODEL_INPUTS, outputCol="inputs"), learner]).fit(decisions)


def predict_fills(decisions: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``p_fill`` of each decision, never quite 0 or 1, and 0.5 without a model."""
    columns = ["fill_id", "order_id", "mode", "filled"]
    if model is None:
        return decisions.select(*columns, F.lit(0.5).alias("p_fill"))
    p = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(decisions).select(*columns, F.least(F.greatest(p, F.lit(LEAST_PROBABILITY)), F.lit(1 - LEAST_PROBABILITY)).alias("p_fill"))
