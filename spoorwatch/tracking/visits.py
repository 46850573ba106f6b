"""Visit analytics. A visit is the events that share an `entryid`, ordered by time, then `seq`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.functions.times import Duration, parse_log_time, to_millis, utc_date
from spoorwatch.operators.joins import SaltedJoin
from spoorwatch.operators.matching import match, match_all
from spoorwatch.operators.subsequences import find_frequent_subsequences
from spoorwatch.plans.pattern import Pattern

PURCHASE_WINDOW = timedelta(minutes=30)


def visit_events(raw_events: DataFrame) -> DataFrame:
    """Select `entryid`, `seq`, `time_ms` and `event_name`, drop rows with nulls and deduplicate."""
    time_ms = parse_log_time(F.col("log_time")).alias("time_ms")
    return (
        raw_events.select("entryid", "seq", time_ms, "event_name").dropna().distinct()
    )


def funnel_patterns(within: Duration = PURCHASE_WINDOW) -> dict[str, Pattern]:
    """Build a cumulative pattern for each funnel stage: product view, add to cart and payment."""
    event_name = F.col("event_name")
    view = Pattern.begin("view", event_name == "product_view").within(within)
    cart = view.followed_by("cart", event_name == "add_to_cart")
    return {
        "view": view,
        "cart": cart,
        "pay": cart.followed_by("pay", event_name == "pay"),
    }


def find_purchases(events: DataFrame, within: Duration = PURCHASE_WINDOW) -> DataFrame:
    """Find product views followed by a cart addition and a payment within the window."""
    pattern = funnel_patterns(within)["pay"]
    return match(
        events, pattern, key="entryid", time="time_ms", carry=["seq"]
    ).selectExpr(
        "entryid",
        "view.seq AS view_seq",
        "cart.seq AS cart_seq",
        "pay.seq AS pay_seq",
        "start_time",
        "end_time",
    )


def compute_funnel_dropoff(
    events: DataFrame, within: Duration = PURCHASE_WINDOW
) -> DataFrame:
    """Count product views per UTC day and their cart and payment conversions within the window."""
    patterns = funnel_patterns(within)
    return (
        match_all(events, patterns, key="entryid", time="time_ms", carry=["seq"])
        .groupBy("entryid", utc_date(F.col("start_time")).alias("view_day"))
        .agg(
            *[F.count_if(F.col("pattern") == stage).alias(stage) for stage in patterns]
        )
        .groupBy("view_day")
        .agg(
            F.sum("view").alias("n_views"),
            F.sum("cart").alias("n_carts"),
            F.sum("pay").alias("n_payments"),
            F.count_if(F.col("pay") > 0).alias("n_paying_visits"),
        )
    )


def find_abandoned_carts(
    events: DataFrame, within: Duration = PURCHASE_WINDOW
) -> DataFrame:
    """Find cart additions whose window expired without a payment by the end of the log."""
    name = F.col("event_name")
    pattern = Pattern.begin("cart", name == "add_to_cart").followed_by(
        "pay", name == "pay"
    )
    paid = match(
        events, pattern.within(within), key="entryid", time="time_ms", carry=["seq"]
    )
    end_ms = F.lit(events.agg(F.max("time_ms")).first()[0]).cast("long")
    expired = events.where(
        (name == "add_to_cart") & (F.col("time_ms") + to_millis(within) <= end_ms)
    )
    abandoned = expired.join(paid.select("cart.seq"), "seq", "left_anti")
    return abandoned.selectExpr("entryid", "seq AS cart_seq", "time_ms AS cart_time")


def find_frequent_sequences(events: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Find sequences of two to four event names in at least a `min_support` fraction of visits."""
    df = find_frequent_subsequences(
        events, "entryid", ["time_ms", "seq"], "event_name", min_support
    )
    return df.withColumnRenamed("support", "n_visits")


def count_transitions(events: DataFrame) -> DataFrame:
    """Count each visit's direct transitions from `from_name` to `to_name`, in column `n`."""
    adjacent_pair = Pattern.run_of(2, F.lit(True), strict=True)
    return (
        match(
            events, adjacent_pair, key="entryid", time="time_ms", carry=["event_name"]
        )
        .groupBy(
            "entryid",
            F.col("first_event.event_name").alias("from_name"),
            F.col("last_event.event_name").alias("to_name"),
        )
        .agg(F.count("*").alias("n"))
    )


def fit_transition_probabilities(
    transitions: DataFrame, events: DataFrame
) -> DataFrame:
    """Estimate each observed transition's `probability`, add-one smoothed over all event names."""
    n_event_names = events.select("event_name").distinct().count()
    pair_counts = transitions.groupBy("from_name", "to_name").agg(F.sum("n").alias("n"))
    totals = transitions.groupBy("from_name").agg(F.sum("n").alias("total"))
    probability = (F.col("n") + 1) / (F.col("total") + n_event_names)
    joined_df = SaltedJoin(pair_counts, ["from_name"]).join(totals)
    return joined_df.select("from_name", "to_name", probability.alias("probability"))


def score_surprisal(transitions: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Compute each visit's `surprise` as the mean negative log probability of its transitions."""
    return (
        SaltedJoin(transitions, ["from_name", "to_name"])
        .join(probabilities)
        .groupBy("entryid")
        .agg(
            F.sum("n").alias("n_transitions"),
            F.expr("abs(sum(n * ln(probability))) / sum(n) AS surprise"),
        )
    )
