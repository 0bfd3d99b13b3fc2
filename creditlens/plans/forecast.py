"""Forecast of what each account borrows in a month, from what is known before it.

A month's model learns from the two months before it: for each, the features of
all accounts as of its first day, and what they then borrowed. So neither the
features nor the model of a month have seen anything dated in it or later.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import stored

log = logging.getLogger("creditlens.forecast")

_FEATURES = ["average", "usual", "steady", "spend_log", "click_log", "limit_amt"]


def _months_before(month: dt.date, n: int) -> dt.date:
    at = month.year * 12 + month.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


@dataclass
class History:
    """Loans, spend and clicks of every account by month, and its account data."""

    accounts: DataFrame
    months: DataFrame

    @classmethod
    def of(cls, users: DataFrame, loans: DataFrame, purchases: DataFrame, clicks: DataFrame) -> History:
        def monthly(df: DataFrame, time: str, **sums) -> DataFrame:
            month = F.trunc(time, "month").alias("month")
            return df.where(F.col(time).isNotNull()).groupBy("uid", month).agg(*(v.alias(n) for n, v in sums.items()))

        parts = [
            monthly(loans, "loan_time", borrowed=F.sum("loan_amount"), n_loans=F.count("*")),
            monthly(purchases, "buy_time", spend=F.sum(F.col("price") * F.greatest(F.coalesce("qty", F.lit(0)), F.lit(0))).cast("double")),
            monthly(clicks, "click_time", clicks=F.count("*")),
        ]
        months = parts[0]
        for part in parts[1:]:
            months = months.unionByName(part, allowMissingColumns=True)
        accounts = users.groupBy("uid").agg(F.max("limit_amt").cast("double").alias("limit_amt"))
        return cls(stored(accounts, "forecast-accounts"), stored(months, "forecast-months"))

    def borrowed_in(self, month: dt.date) -> DataFrame:
        """``uid, actual``: each account's loan total of a month, 0 if none."""
        found = self.months.where(F.col("month") == F.lit(month)).groupBy("uid").agg(F.sum("borrowed").alias("actual"))
        return self.accounts.select("uid").join(found, "uid", "left").select("uid", F.coalesce("actual", F.lit(0)).cast("decimal(30,10)").alias("actual"))

    def features(self, month: dt.date, first: dt.date) -> DataFrame:
        """What is known of every account on the first day of ``month``, from ``first`` on.

        An average over few loans says little about an account. ``usual`` takes its
        number of loans at everybody's mean amount, and ``steady`` weighs its
        average by that number, so that the model can trust long histories more.
        Spend and clicks count by their logarithm, as the most active accounts
        don't borrow in proportion.
        """
        n = float((month.year - first.year) * 12 + month.month - first.month)
        before = self.months.where((F.col("month") < F.lit(month)) & (F.col("month") >= F.lit(first)))
        known = before.groupBy("uid").agg(
            (F.sum("borrowed").cast("double") / n).alias("average"),
            F.sum("n_loans").alias("n_loans"),
            F.log1p(F.sum("spend") / n).alias("spend_log"),
            F.log1p(F.sum("clicks") / n).alias("click_log"),
        )
        mean_loan = before.agg(F.sum("borrowed").cast("double") / F.nullif(F.sum("n_loans"), F.lit(0))).scalar()
        joined = self.accounts.join(known, "uid", "left").na.fill(0)
        return joined.select(
            "*",
            (F.col("n_loans") / n * F.coalesce(mean_loan, F.lit(0.0))).alias("usual"),
            (F.col("average") * F.col("n_loans") / (F.col("n_loans") + 4)).alias("steady"),
        )


def fit_month(history: History, month: dt.date, first: dt.date, learned_months: int = 2) -> PipelineModel:
    """A model of what accounts borrow in ``month``, learned from the months before it."""
    examples = None
    for back in range(1, learned_months + 1):
        target = _months_before(month, back)
        rows = history.features(target, first).join(history.borrowed_in(target), "uid")
        examples = rows if examples is None else examples.unionByName(rows)
    # The more an account borrows, the more its total varies.
    examples = examples.withColumn("actual", F.col("actual").cast("double")).withColumn("weight", 1 / (1 + F.col("n_loans")))
    regression = LinearRegression(labelCol="actual", weightCol="weight", regParam=1e-3, solver="normal", predictionCol="predicted")
    return Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), regression]).fit(examples)


def predict(model: PipelineModel, features: DataFrame, name: str) -> DataFrame:
    """``uid`` and the predicted total, never negative."""
    return model.transform(features).select("uid", F.greatest("predicted", F.lit(0.0)).alias(name))


def credit_demand_forecast(
    history: History, month: dt.date, first: dt.date, model_path: str | None = None
) -> DataFrame:
    """Per account: ``actual`` and ``backtest`` for the month before ``month``, and ``forecast`` for ``month``.

    ``first`` is the first month with data. The model of ``month`` is stored at
    ``model_path`` for later scoring. The backtest's error is logged beside that
    of each account's average.
    """
    tested = _months_before(month, 1)
    if not history.accounts.take(1):
        return history.borrowed_in(tested).select("uid", "actual", F.lit(0.0).alias("backtest"), F.lit(0.0).alias("forecast"))
    known = history.features(tested, first)
    backtest = predict(fit_month(history, tested, first), known, "backtest")
    model = fit_month(history, month, first)
    if model_path:
        model.write().save(model_path)
    forecast = predict(model, history.features(month, first), "forecast")
    result = stored(history.borrowed_in(tested).join(backtest, "uid").join(forecast, "uid"), "credit-demand")
    errors = backtest_errors(result, known)
    log.info("root mean square error for %s: %.2f, of each account's average %.2f", tested, *errors)
    return result


def backtest_errors(result: DataFrame, known: DataFrame) -> tuple[float, float]:
    """Root mean square error of the backtest, and of taking each account's average month instead."""
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("actual").cast("double")) ** 2))
    return tuple(result.join(known.select("uid", "average"), "uid").agg(error("backtest"), error("average")).first())
