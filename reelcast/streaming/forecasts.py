"""Score scenarios as they are submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelcast import schemas
from reelcast.models.store import load_model
from reelcast.scenarios.forecast import predict, with_outlook
from reelcast.scenarios.validation import (
    deduplicate_scenarios,
    get_unscorable_scenarios,
)
from reelcast.sources.keyed_table import KeyedTable
from reelcast.streaming.runner import start

FORECAST = schemas.struct_type(
    scenario_id=schemas.LONG,
    submitted_at=schemas.TIMESTAMP,
    predicted_log_revenue=schemas.DOUBLE,
    predicted_revenue=schemas.DOUBLE,
    roi_band=schemas.STRING,
)


def forecast_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the forecast table written by :func:`score_scenario_stream`."""
    return KeyedTable(spark, f"{output}/forecasts", ["scenario_id"])


def score_scenario_stream(
    scenarios: DataFrame,
    profiles: DataFrame,
    model_folder: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each valid scenario once with the saved model, and quarantine the rest in ``unscorable``.

    Seen IDs are kept in the state store, so duplicates are dropped however late they arrive.
    """
    spark = scenarios.sparkSession
    model = load_model(spark, model_folder).model
    forecasts = forecast_table(spark, output).created(FORECAST)
    quarantine = KeyedTable(spark, f"{output}/unscorable", ["scenario_id"]).created(
        get_unscorable_scenarios(scenarios).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not quarantine.has_batch(batch_id):
            quarantine.merge(get_unscorable_scenarios(batch_df), batch_id=batch_id)
        if not forecasts.has_batch(batch_id):
            predictions = predict(batch_df, profiles, model, keep=["submitted_at"])
            forecasts.merge(
                with_outlook(predictions).select(*FORECAST.names), batch_id=batch_id
            )

    return start(deduplicate_scenarios(scenarios), write_batch, output, interval)
