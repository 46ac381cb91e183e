"""A model of which employees reach a call success ratio above 0.75.

Features come from each employee's deal activity (volume, units, returns,
markets, products, buyer ages), aggregated per caller before joining to the
employee's call figures.  The label is the employee's own success ratio over
all their call rows.  A logistic regression from Spark ML is fitted on a
random training share and scored on every employee, so the held-out rows
measure how well deal activity predicts call success.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.numbers import safe_ratio
from callboard.operators.aggregates import spread
from callboard.session import reliable_checkpoint
from callboard.sources.tables import Tables

FEATURES = [
    "deals",
    "units",
    "returns",
    "countries",
    "products",
    "avg_quantity",
    "avg_age",
    "share_netherlands",
]


def deal_features(deals: DataFrame) -> DataFrame:
    """Per caller: deal count, units, return deals, distinct countries and
    products, mean quantity and buyer age, and the Netherlands share."""
    q = F.col("quantity")
    return (
        spread(deals.where(F.col("caller_id").isNotNull()), "caller_id")
        .groupBy(F.col("caller_id").alias("id"))
        .agg(
            F.count(F.lit(1)).cast("double").alias("deals"),
            F.coalesce(F.sum(q), F.lit(0)).cast("double").alias("units"),
            F.count_if(q < 0).cast("double").alias("returns"),
            F.approx_count_distinct("country").cast("double").alias("countries"),
            F.approx_count_distinct("product_sold").cast("double").alias("products"),
            F.coalesce(F.avg(q), F.lit(0.0)).alias("avg_quantity"),
            F.coalesce(F.avg(F.when(F.col("age").between(16, 100), F.col("age"))), F.lit(0.0)).alias("avg_age"),
            F.coalesce(safe_ratio(F.count_if(F.col("country") == "Netherlands"), F.count(F.lit(1))), F.lit(0.0)).alias(
                "share_netherlands"
            ),
        )
    )


def labelled_employees(staff: DataFrame, call_areas: DataFrame, deals: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Distinct staff ids, their label (call success ratio above the threshold,
    null without a ratio) and deal features (zero without deals)."""
    ids = staff.where(F.col("id").isNotNull()).select("id").distinct()
    calls = call_areas.groupBy("id").agg(
        safe_ratio(F.sum("calls_successful"), F.sum("calls_made")).alias("success_ratio")
    )
    rows = ids.join(calls, "id", "left").join(deal_features(deals), "id", "left")
    return rows.select(
        "id",
        (F.col("success_ratio") > F.lit(threshold)).cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES],
    )


def top_performer_classifier(
    staff: DataFrame, call_areas: DataFrame, deals: DataFrame, test_share: float = 0.2, seed: int = 11
) -> DataFrame:
    """Fit on a random share of the employees with a known label and score
    everyone.

    Columns: id, split ('train', 'test', or 'unlabelled' for employees without a
    success ratio), label, probability, predicted, and on every row the share of test
    employees that are predicted right (accuracy) and that of the commoner label among
    them (majority_share), which a useful model exceeds.  The split follows from the id
    and the seed.  Without anyone to learn from, there are no predictions.
    """
    tested = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1000)) < int(test_share * 1000)
    split = F.when(F.col("label").isNull(), "unlabelled").when(tested, "test").otherwise("train")
    data = labelled_employees(staff, call_areas, deals).withColumn("split", split)
    train = data.where("split = 'train'")
    if train.isEmpty():
        unknown = F.lit(None)
        scored = data.withColumns({"chance": unknown.cast("double"), "predicted": unknown.cast("boolean")})
    else:
        model = Pipeline(
            stages=[
                VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                StandardScaler(inputCol="raw", outputCol="features"),
                LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
            ]
        ).fit(train)
        scored = model.transform(data).withColumns(
            {"chance": vector_to_array("probability")[1], "predicted": F.col("prediction") > 0}
        )
    label = F.col("label") > 0
    scored = reliable_checkpoint(
        scored.select("id", "split", label.alias("label"), F.col("chance").alias("probability"), "predicted")
    )
    right = F.col("label") == F.col("predicted")
    positive = F.avg(F.col("label").cast("double"))
    test = scored.where("split = 'test'")
    return scored.select(
        "*",
        test.select(F.avg(right.cast("double"))).scalar().alias("accuracy"),
        test.select(F.greatest(positive, 1 - positive)).scalar().alias("majority_share"),
    )


def top_performer_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_performer_classifier(t.staff, t.call_areas, t.deals)
