"""What drives card tip percentage: a linear model fitted with Spark MLlib.

The label is a card trip's tip as a percentage of its fare.  Features are
pickup hour and ISO weekday (one-hot), trip distance and duration, pickup
and dropoff borough (one-hot, unmatched as its own level) and the airport
flag.  ``LinearRegression`` solves the normal equations from a distributed
aggregate of feature moments, so training data never gathers on one
machine.  Quality is measured on a held-out split against the baseline of
predicting the training mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.config import CARD_PAYMENT_CODE

CATEGORICAL = ("pickup_hour", "pickup_dow_num", "pickup_borough", "dropoff_borough")
NUMERIC = ("trip_distance", "duration_min", "airport")

MODEL_OUTPUT_DDL = "term string, kind string, value double"


def tip_training_rows(trips: DataFrame) -> DataFrame:
    """Card trips with the label and raw features.

    Trips whose tip percentage is undefined (zero fare, possible only under
    relaxed rules) have no label and are left out of training.
    """
    card = trips.where(F.col("payment_type") == F.lit(CARD_PAYMENT_CODE))
    return card.select(
        (F.try_divide(F.col("tip_amount"), F.col("fare_amount")) * F.lit(100.0)).alias("tip_pct"),
        F.col("pickup_hour").cast("string").alias("pickup_hour"),
        F.col("pickup_dow_num").cast("string").alias("pickup_dow_num"),
        F.coalesce("pickup_borough", F.lit("(unmatched)")).alias("pickup_borough"),
        F.coalesce("dropoff_borough", F.lit("(unmatched)")).alias("dropoff_borough"),
        "trip_distance",
        "duration_min",
        F.coalesce(F.col("is_airport_trip").cast("double"), F.lit(0.0)).alias("airport"),
    ).where(F.col("tip_pct").isNotNull())


def tip_rate_model(trips: DataFrame, test_fraction: float = 0.2, seed: int = 7,
                   reg_param: float = 0.0) -> DataFrame:
    """Fit the tip model and report its effects and held-out quality.

    Returns rows ``(term, kind, value)``: ``coefficient`` rows give the
    change in tip percentage per unit of a numeric feature or for a category
    level against the reference level (the rarest one, left out);
    ``metric`` rows give training and held-out row counts, held-out RMSE and
    R², and the RMSE of the mean-only baseline on the same held-out rows.
    """
    # Equal rows fall on the same side, whatever the partitioning or a retry.
    rows = tip_training_rows(trips)
    place = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1_000_000))
    rows = rows.withColumn("held_out", place < test_fraction * 1_000_000)
    # Category levels are indexed over all rows so that held-out rows never
    # carry an unseen level.  Features with one level only explain nothing.
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL]).fit(rows)
    levels = {c: labels for c, labels in zip(CATEGORICAL, indexer.labelsArray) if len(labels) > 1}
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in levels],
        outputCols=[f"{c}_vec" for c in levels],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in levels] + list(NUMERIC), outputCol="features"
    )
    lr = LinearRegression(featuresCol="features", labelCol="tip_pct", regParam=reg_param,
                          solver="normal")
    indexed = indexer.transform(rows)
    model = Pipeline(stages=[encoder, assembler, lr]).fit(indexed.where(~F.col("held_out")))

    lr_model = model.stages[-1]
    names: list[str] = []
    for c, labels in levels.items():
        # Levels are ordered by frequency; dropLast leaves out the rarest,
        # which is the reference level of each categorical feature.
        names.extend(f"{c}={label}" for label in labels[:-1])
    names.extend(NUMERIC)
    coefs = lr_model.coefficients.toArray().tolist()

    error = F.pow(F.col("tip_pct") - F.col("prediction"), 2)
    parts = model.transform(indexed).groupBy("held_out").agg(
        F.count(F.lit(1)).alias("n"), F.avg("tip_pct").alias("mean"),
        F.var_pop("tip_pct").alias("spread"), F.avg(error).alias("error"),
    )
    sides = {row.held_out: row for row in parts.collect()}
    train, test = sides[False], sides.get(True)
    rmse = r2 = baseline = None
    if test:
        rmse = test.error**0.5
        r2 = 1 - test.error / test.spread if test.spread else None
        baseline = (test.spread + (test.mean - train.mean) ** 2) ** 0.5

    out = [("intercept", "coefficient", float(lr_model.intercept))]
    out += [(n, "coefficient", float(v)) for n, v in zip(names, coefs)]
    out += [
        ("train_rows", "metric", float(train.n)),
        ("test_rows", "metric", float(test.n if test else 0)),
        ("test_rmse", "metric", rmse),
        ("test_r2", "metric", r2),
        ("baseline_rmse", "metric", baseline),
    ]
    return trips.sparkSession.createDataFrame(out, MODEL_OUTPUT_DDL)
