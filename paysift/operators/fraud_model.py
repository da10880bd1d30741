"""A random forest that learns fraud from labelled payments.

Features are cut into fixed steps, and rows that agree in all of them count as one
training row with their number as weight.  So every labelled payment is learned
from, while the training table grows with the steps in use rather than with the
payments.  Counts are whole numbers and training rows have a fixed order, so the
same payments and seed give the same forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.sources.store import materialize


def _steps(value: Column, per_doubling: int) -> Column:
    """Steps of equal ratio for 1 + value; -1 for a null or negative one."""
    return F.when(value >= 0, F.floor(F.log2(1 + value) * per_doubling)).otherwise(-1)


def _features() -> dict[str, Column]:
    z = F.col("amount_zscore")
    return {
        "amount": _steps(F.col("amount"), 6),
        "hour": F.col("hour"),
        "velocity": _steps(F.col("txn_velocity"), 3),
        "gap": _steps(F.col("time_since_last"), 1),
        "zscore": F.signum(z) * F.floor(F.log2(1 + F.abs(z)) * 3),
        "usual_amount": _steps(F.col("user_avg_amount"), 1),
    }


def _binned(processed: DataFrame, *keep: str | Column) -> DataFrame:
    return processed.select(*keep, *[F.coalesce(c, F.lit(-1)).cast("int").alias(f"_{n}") for n, c in _features().items()])


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[f"_{n}" for n in _features()], outputCol="_features")


def train_fraud_model(labelled: DataFrame, seed: int = 42, trees: int = 40, depth: int = 10) -> RandomForestClassificationModel | None:
    """The forest fitted on all rows; None if they hold no fraud, or only fraud. A null label counts as no fraud."""
    label = F.coalesce((F.col("is_fraud") == 1).cast("double"), F.lit(0.0)).alias("_label")
    names = [f"_{n}" for n in _features()]
    cells = materialize(_binned(labelled, label).groupBy("_label", *names).agg(F.count("*").cast("double").alias("_weight")), "fraud_model_cells")
    if cells.select("_label").distinct().count() < 2:
        return None
    parts = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = cells.repartition(parts, *names).sortWithinPartitions(*names, "_label")
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_features", weightCol="_weight", numTrees=trees, maxDepth=depth,
                                    maxBins=256, seed=seed)
    return forest.fit(_assembler().transform(ordered))


def fraud_scores(model: RandomForestClassificationModel | None, processed: DataFrame) -> DataFrame:
    """(transaction_id, is_fraud, fraud_score): the forest's probability of fraud, 0 without a forest."""
    if model is None:
        return processed.select("transaction_id", "is_fraud", F.lit(0.0).alias("fraud_score"))
    scored = model.transform(_assembler().transform(_binned(processed, "transaction_id", "is_fraud")))
    return scored.select("transaction_id", "is_fraud", vector_to_array("probability")[1].alias("fraud_score"))
