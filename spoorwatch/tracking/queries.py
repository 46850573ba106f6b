"""Entry points that run the tracking jobs with default settings on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoorwatch.sources.readers import load_table
from spoorwatch.sources.sinks import write_table
from spoorwatch.sources.storage import materialize, new_work_dir
from spoorwatch.tracking import visits


def tracking_purchase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find view, cart and payment sequences completed within thirty minutes in a single visit."""
    return visits.find_purchases(_events(spark, data_dir))


def tracking_funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily product views that reach each funnel stage within thirty minutes."""
    return visits.compute_funnel_dropoff(_events(spark, data_dir))


def tracking_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart additions not followed by a payment within thirty minutes."""
    return visits.find_abandoned_carts(_events(spark, data_dir))


def frequent_tracking_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event sequences that occur in at least 5% of visits, as candidates for new patterns."""
    return visits.find_frequent_sequences(_events(spark, data_dir))


def tracking_visit_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visit's surprisal using transition probabilities fitted on all visits."""
    events = _events(spark, data_dir)
    transitions = materialize(visits.count_transitions(events), "transitions")
    probabilities = visits.fit_transition_probabilities(transitions, events)
    model_df = write_table(
        probabilities, new_work_dir(spark, "transition-probabilities")
    )
    return visits.score_surprisal(transitions, model_df)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned visit events so hot-key sampling does not repeat deduplication."""
    raw_events = load_table(spark, data_dir, "tracking_events")
    return materialize(visits.visit_events(raw_events), "visit-events")
