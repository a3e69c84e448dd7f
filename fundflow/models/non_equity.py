"""Classify non-equity funds, using the ignore list as training labels.

Bond and bullion funds have distinctive holdings files: few tickers match the security master, names
contain coupons and maturities, and prices are near par. Tokens from the fund name are also used as features.
"""

from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.numbers import parse_grouped_number
from fundflow.jobs.cleaning import match_securities
from fundflow.models import training
from fundflow.operators.joins import join_summary
from fundflow.session import materialize
from fundflow.sources.warehouse import Warehouse

MODEL_NAME = "non_equity_funds"

# Funds whose id is divisible by this value are held out as the test set.
TEST_EVERY = 5

# Each feature is the fraction of a fund's lines that satisfy the condition.
_LINE_FEATURES = {
    "matched": "stock_id IS NOT NULL",
    "currency": "is_currency",
    "with_coupon": "name RLIKE '[0-9] ?%'",
    "with_maturity": "name RLIKE '(19|20)[0-9]{2}'",
    "numbered_ticker": "ticker RLIKE '[0-9]'",
    "placeholder_ticker": "NOT ticker RLIKE '[A-Za-z0-9]'",
    "near_par": "price BETWEEN 90 AND 110",
}


def build_fund_features(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return ``etf_id``, ``fund_name`` and aggregated line features for each known fund that has lines."""
    feature_columns = [
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in _LINE_FEATURES.items()
    ]
    matched = match_securities(lines, stocks).withColumn(
        "price", parse_grouped_number(F.col("price"))
    )
    return (
        matched.groupBy("etf_id")
        .agg(*feature_columns)
        .join(stocks.selectExpr("id AS etf_id", "name AS fund_name"), "etf_id")
    )


def classify_funds(
    warehouse: Warehouse, lines: DataFrame, ignored: DataFrame
) -> DataFrame:
    """Train and save the model, publish its test set metrics, and score every fund."""
    labels = ignored.selectExpr("etf_id", "true AS is_ignored").distinct()
    funds = materialize(
        join_summary(
            build_fund_features(lines, warehouse.stocks.read()),
            labels,
            ["etf_id"],
            "left",
        )
        .fillna({"is_ignored": False})
        .withColumn("is_test", F.col("etf_id") % TEST_EVERY == 0)
    )
    featurizers = [
        RegexTokenizer(inputCol="fund_name", outputCol="words", pattern=r"\W+"),
        HashingTF(
            inputCol="words", outputCol="name_words", numFeatures=4096, binary=True
        ),
        VectorAssembler(
            inputCols=[*_LINE_FEATURES, "name_words"], outputCol="features"
        ),
    ]
    train_df = funds.filter("NOT is_test").selectExpr(
        "fund_name", *_LINE_FEATURES, "is_ignored AS label"
    )
    model = training.fit_classifier(train_df, featurizers, penalty=0.3)
    warehouse.save_model(MODEL_NAME, model)
    scored = training.score(model, funds).select(
        "etf_id", "is_ignored", "is_test", "score"
    )
    warehouse.publish(
        f"{MODEL_NAME}_quality",
        training.ranking_quality(scored.filter("is_test"), "is_ignored"),
    )
    return scored


def score_funds(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Score the funds in new files with the latest saved model."""
    features = build_fund_features(lines, warehouse.stocks.read())
    return training.score(warehouse.load_model(MODEL_NAME), features).select(
        "etf_id", "score"
    )
