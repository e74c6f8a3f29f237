"""A sale-price model: learn prices of sold players, predict prices of unsold ones.

Features are the six scored attributes as categories (exact text, unseen
values mapped to their own bucket) plus the floor price. The regression is
Spark ML's distributed linear regression with a Huber loss, so a few absurd
prices in the ledger do not drag the fit. Everything runs as Spark jobs;
the fitted model is a handful of coefficients.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.scoring import DEFAULT_WEIGHTS, points_expr

CATEGORIES = list(DEFAULT_WEIGHTS)


def _features(df: DataFrame) -> DataFrame:
    cols = {c: F.coalesce(F.col(c), F.lit("<null>")) for c in CATEGORIES}
    return df.withColumns(cols).withColumn("points", points_expr(df.columns).cast("double"))


def training_rows(ledger: DataFrame) -> DataFrame:
    """Sold players with a positive price: the examples the model learns from."""
    sold = ledger.where(
        F.col("owner").isNotNull() & F.col("auction_price").isNotNull() & (F.col("auction_price") > 0)
    )
    return _features(sold).withColumn("label", F.col("auction_price").cast("double"))


def fit_price_model(training: DataFrame, reg_param: float = 0.0) -> PipelineModel:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORIES],
        outputCols=[f"{c}_vec" for c in CATEGORIES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORIES] + ["points"], outputCol="features"
    )
    regression = LinearRegression(
        featuresCol="features", labelCol="label", loss="huber", regParam=reg_param, maxIter=100
    )
    return Pipeline(stages=[*indexers, encoder, assembler, regression]).fit(training)


def predict_prices(model: PipelineModel, players: DataFrame) -> DataFrame:
    """``player_id, name, points, predicted_price`` (rounded to a whole amount)."""
    scored = model.transform(_features(players))
    return scored.select(
        "player_id",
        "name",
        F.col("points").cast("long").alias("points"),
        F.round(F.col("prediction")).cast("long").alias("predicted_price"),
    )


def sale_price_model(ledger: DataFrame, reg_param: float = 0.0) -> DataFrame:
    """Fit on sold players and predict a price for every unsold one."""
    model = fit_price_model(training_rows(ledger), reg_param)
    unsold = ledger.where(F.col("owner").isNull())
    return predict_prices(model, unsold)


def weights_from_sales(ledger: DataFrame) -> DataFrame:
    """The attribute weights that fit the prices paid best, next to those in use.

    Least squares over all rows with owner and price, without a base price. Of equally
    good solutions the smallest is taken, so a value nobody sold has gets 0. Spark
    reduces the sales to one row per combination of scored values, of which there are
    a few thousand at most whatever the number of players; only these are solved here.
    """
    pairs = [(c, v, w) for c, weights in DEFAULT_WEIGHTS.items() for v, w in weights.items()]
    scored = [F.when(F.col(c).isin(*DEFAULT_WEIGHTS[c]), F.col(c)).alias(c) for c in CATEGORIES]
    combinations = (
        ledger.where(F.col("owner").isNotNull() & F.col("auction_price").isNotNull())
        .groupBy(*scored)
        .agg(F.count("*").alias("n"), F.avg("auction_price").alias("price"))
        .orderBy(*CATEGORIES)
        .collect()
    )
    holds = np.array([[r[c] == v for c, v, _ in pairs] for r in combinations], float).reshape(-1, len(pairs))
    n, price = (np.array([r[c] for r in combinations], float) for c in ("n", "price"))
    paid = np.linalg.pinv(holds * np.sqrt(n)[:, None]) @ (price * np.sqrt(n))
    rows = [(*pair, int(sales), float(w)) for pair, sales, w in zip(pairs, n @ holds, paid)]
    return ledger.sparkSession.createDataFrame(
        rows, "column string, value string, current_weight long, sales long, paid_weight double"
    )
