"""Serving layer for the dashboards. Reads only published tables, never source tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxtally.arguments import choose
from boxtally.plans.refresh import read_kpis
from boxtally.plans.tiles import TileFeed
from boxtally.reports import boards, trends
from boxtally.settings import read_settings
from boxtally.sinks.tables import read_published


def board(
    spark: SparkSession,
    output_dir: str,
    layout: str = "market",
    settings_file: str | None = None,
) -> DataFrame:
    """Return the published KPI table in the given layout: ``market``, ``summary``, ``targets`` or ``change``."""
    layouts = {
        "market": boards.board_layout,
        "summary": boards.summary_layout,
        "targets": partial(
            boards.dial_layout, targets=read_settings(spark, settings_file).targets
        ),
        "change": boards.change_layout,
    }
    choose("layout", layout, layouts)
    return layouts[layout](read_published(spark, f"{output_dir}/kpi"))


def chart(spark: SparkSession, output_dir: str, as_of: datetime) -> DataFrame:
    """Return the data points for the chart tiles from the published daily history."""
    return trends.format_chart_points(
        trends.daily_points(
            read_published(spark, f"{output_dir}/daily_history"), as_of.date()
        )
    )


def publish_tiles(
    spark: SparkSession, output_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Publish the KPI table's values as tile events and return the latest payload per tile."""
    feed = TileFeed(spark, output_dir)
    feed.publish(
        read_kpis(spark, output_dir), read_settings(spark, settings_file).targets
    )
    return feed.latest()
