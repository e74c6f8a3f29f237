"""The sale-price model learns attribute-driven prices and generalises to held-out rows."""

import random

from pyspark.sql import functions as F

from gavel.operators.pricing import fit_price_model, predict_prices, sale_price_model, training_rows
from gavel.schemas import LEDGER_SCHEMA
from tests.conftest import data_root

LEVELS = ["Beginner", "Intermediate", "Advanced", "Expert", None, "Pro"]


def _made_up_ledger(spark, n=3000, seed=5):
    """Invented sold players whose price follows their skill and batting level."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        skill = rnd.choice(["Batsman", "Bowler", "All Rounder", "Coach"])
        bat = rnd.choice(LEVELS)
        price = 500 + (600 if skill == "All Rounder" else 200) + 150 * (LEVELS.index(bat) if bat in LEVELS[:4] else 0)
        price += rnd.randint(-50, 50)
        sold = i % 5 != 0
        rows.append((
            i + 1, f"P{i}", 100 + i, "30", None, rnd.choice(["Opener", "Finisher"]), skill, bat,
            rnd.choice(LEVELS), rnd.choice(["Fast", "Spin", "None"]), rnd.choice(["Yes", "No"]),
            "Red" if sold else None, price if sold else 0, "regular",
        ))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _held_out_errors(rows):
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    model = fit_price_model(train)
    pred = predict_prices(model, test).join(test.select("player_id", "label"), "player_id")
    mean = train.agg(F.avg("label")).first()[0]
    return pred.agg(
        F.avg(F.abs(F.col("predicted_price") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("baseline"),
    ).first()


def test_model_learns_attribute_driven_prices(spark):
    err = _held_out_errors(training_rows(_made_up_ledger(spark)))
    assert err["model"] < 0.3 * err["baseline"]


def test_model_is_no_worse_than_the_mean_on_real_sales(spark):
    ledger = spark.read.parquet(f"{data_root()}/sf0.01/ledger.parquet")
    err = _held_out_errors(training_rows(ledger).where(F.col("label") <= 5000))
    assert err["model"] <= 1.05 * err["baseline"]


def test_every_unsold_player_gets_a_prediction(spark):
    ledger = spark.read.parquet(f"{data_root()}/odd/ledger.parquet")
    out = sale_price_model(ledger)
    assert out.count() == ledger.where(F.col("owner").isNull()).count()
    assert out.where(F.col("predicted_price").isNull()).count() == 0
