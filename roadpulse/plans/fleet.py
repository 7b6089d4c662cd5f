"""Fleet-wide plans: snapshots, pickup zones, demand forecast and the position history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import dispatch, fleet, logs
from roadpulse.operators.pings import arrival_pings, decoded_pings, event_time_pings
from roadpulse.operators.trips import pair_trips
from roadpulse.session import run_folder
from roadpulse.sources.feeds import read_feed, read_table

#: Source names of the history, with each topic's table and line layout.
TOPICS = {"plain": ("plain_feed", "plain"), "tracker": ("tracker_feed", "plain"),
          "flagged": ("flagged_feed", "flagged"), "epoch": ("epoch_feed", "epoch")}


def _feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_feed(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every taxi's position at each full five minutes."""
    return fleet.fleet_snapshots(event_time_pings(_feed(spark, tables_dir, "plain_feed"), "plain"))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where trips start unusually often, to place waiting taxis."""
    return fleet.pickup_zones(pair_trips(arrival_pings(_feed(spark, tables_dir, "flagged_feed"), "flagged")))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups expected and counted per area and hour of the latest day."""
    return fleet.pickup_demand_forecast(decoded_pings(_feed(spark, tables_dir, "flagged_feed"), "flagged"))


def history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one history of all taxis' positions as a table and return it."""
    topics = {name: decoded_pings(_feed(spark, tables_dir, table), layout) for name, (table, layout) in TOPICS.items()}
    merged = fleet.ping_history(topics, logs.log_pings(read_table(spark, tables_dir, "log_lines")),
                                read_table(spark, tables_dir, "stored_pings"))
    path = out_dir or run_folder(spark, "ping-history")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def free_taxis_near_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest free taxi of every pickup, to judge how well taxis are dispatched."""
    return dispatch.nearest_free_taxi(event_time_pings(_feed(spark, tables_dir, "flagged_feed"), "flagged"))
