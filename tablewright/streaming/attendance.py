"""Streaming inference for match attendance forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.persistence import load_model
from tablewright.plans.football.attendance import FORECASTS, forecast_open_matches
from tablewright.plans.football.schema import sheet_ddl
from tablewright.streaming.inbox import Inbox
from tablewright.streaming.sinks import AppendTable


def get_forecast_table(output: str) -> AppendTable:
    """Return the sink table for `stream_attendance_forecasts`."""
    return AppendTable(f"{output}/answers", FORECASTS)


def stream_attendance_forecasts(
    spark: SparkSession, inbox: Inbox, model_dir: str, output: str
) -> DataFrame:
    """Forecast each incoming match with no attendance exactly once, and return all forecasts.

    The saved model is loaded before the stream starts, and is never retrained.
    """
    model = load_model(spark, model_dir)
    table = get_forecast_table(output)

    def process_batch(matches: DataFrame, batch_id: int) -> None:
        table.append(forecast_open_matches(matches, model), batch_id)

    inbox.process(spark, sheet_ddl("football_matches"), process_batch, output)
    return table.read(spark)
