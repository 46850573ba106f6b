"""Train and apply an account takeover classifier, using fraud review verdicts as labels."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.accounts.profiles import (
    get_login_patterns,
    find_rule_hits,
    get_transaction_patterns,
)
from spoorwatch.functions.conditions import above, is_positive_finite
from spoorwatch.logins.rules import failed, is_internal_ip, is_success
from spoorwatch.transactions.rules import (
    LARGE_TRANSACTION_THRESHOLD,
    QUICK_PAIR_THRESHOLD,
)

_NON_FEATURE_COLUMNS = ("user_id", "cohort", "label")


def build_account_features(
    logins: DataFrame, transactions: DataFrame, reviews: DataFrame, holdout_start: date
) -> DataFrame:
    """Return one row per account in any input, with its `cohort`, `label` and log-scaled features.

    Accounts with a verdict before `holdout_start` form the 'train' cohort, the only one with labels.
    Accounts with later verdicts form the 'holdout' cohort, and the rest are 'unlabelled'.
    """
    rules = [*get_login_patterns(), *get_transaction_patterns()]
    hits = find_rule_hits(logins, transactions, rules).groupBy("user_id")
    hits = hits.agg(
        *[F.count_if(F.col("rule_name") == rule).alias(rule) for rule in rules]
    )

    accounts, feature_cols = reviews, []
    for feature_df in (
        _aggregate_login_features(logins),
        _aggregate_transaction_features(transactions),
        hits,
    ):
        accounts = accounts.join(feature_df, "user_id", "full")
        feature_cols += feature_df.drop("user_id").columns

    has_verdict = F.col("compromised").isNotNull()
    is_training = has_verdict & (
        F.col("reviewed_on") < F.lit(holdout_start.isoformat()).cast("date")
    )
    cohort = (
        F.when(is_training, "train")
        .when(has_verdict, "holdout")
        .otherwise("unlabelled")
    )
    return accounts.select(
        "user_id",
        cohort.alias("cohort"),
        F.when(is_training, F.col("compromised").cast("double")).alias("label"),
        *[F.log1p(F.coalesce(name, F.lit(0))).alias(name) for name in feature_cols],
    )


def can_train(accounts: DataFrame) -> bool:
    """Return whether the labelled rows from `build_account_features` contain both classes."""
    return accounts.select("label").dropna().distinct().count() == 2


def train_model(
    accounts: DataFrame, model_path: str, regularization: float = 0.05
) -> None:
    """Fit a logistic regression on the labelled account features and save it to a new path."""
    estimator = LogisticRegression(regParam=regularization, maxIter=25, tol=1e-4)
    estimator.fit(_with_feature_vector(accounts.where("label IS NOT NULL"))).save(
        model_path
    )


def score_accounts(accounts: DataFrame, model_path: str) -> DataFrame:
    """Predict each account's takeover probability (`score`) using the saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(accounts)
    )
    return scored.select(
        "user_id", "cohort", vector_to_array("probability")[1].alias("score")
    )


def _with_feature_vector(accounts: DataFrame) -> DataFrame:
    feature_cols = [
        name for name in accounts.columns if name not in _NON_FEATURE_COLUMNS
    ]
    return accounts.withColumn("features", array_to_vector(F.array(*feature_cols)))


def _aggregate_login_features(logins: DataFrame) -> DataFrame:
    counts_by_ip = (
        logins.where("user_id IS NOT NULL")
        .groupBy("user_id", "ip")
        .agg(
            F.count_if(failed()).alias("failures"),
            F.count_if(is_success()).alias("successes"),
        )
    )
    return counts_by_ip.groupBy("user_id").agg(
        F.expr("sum(failures) AS n_failures"),
        F.expr("sum(successes) AS n_successes"),
        F.expr("count_if(successes > 0) AS n_addresses_let_in"),
        F.expr("count_if(successes = 0) AS n_addresses_kept_out"),
        F.expr(
            "count_if(successes > 0 AND failures > successes) AS n_addresses_guessing_in"
        ),
        F.expr("max(failures) FILTER (WHERE successes > 0) AS most_failures_let_in"),
        F.count_if(is_internal_ip()).alias("n_inside_addresses"),
    )


def _aggregate_transaction_features(transactions: DataFrame) -> DataFrame:
    amount = F.when(is_positive_finite(F.col("amount")), F.col("amount"))
    is_outflow = F.col("transaction_type").isin("TRANSFER", "WITHDRAW")
    return (
        transactions.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_if(above(amount, LARGE_TRANSACTION_THRESHOLD)).alias("n_large"),
            F.count_if(is_outflow & above(amount, QUICK_PAIR_THRESHOLD)).alias(
                "n_sizeable_outflows"
            ),
            F.max(amount).alias("largest_amount"),
            F.abs(F.max(F.log(amount)) - F.avg(F.log(amount))).alias(
                "largest_above_usual"
            ),
        )
    )
