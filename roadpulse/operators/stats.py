"""Running statistics per taxi and their text report.

After every segment: how many segments the taxi has had, the unweighted mean
of their speeds (sum of speeds over count, not distance over time) and the
total distance so far. The running sums use the bucketed sequence operator,
so a busy taxi's prefix sums are computed in parallel pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import two_decimals
from roadpulse.operators.pings import TAXI
from roadpulse.operators.sequence import with_running
from roadpulse.sources.feeds import ARRIVAL_ORDER


def running_stats(rows: DataFrame, speed: str = "speed_mps", distance: str = "distance_m",
                  order: Sequence[str] = ARRIVAL_ORDER,
                  names: tuple[str, str, str] = ("segment_count", "avg_speed_mps", "total_distance_m")
                  ) -> DataFrame:
    """Add running count, mean ``speed`` and summed ``distance`` per taxi (current row included)."""
    count_name, mean_name, total_name = names
    out = with_running(rows, TAXI, order, "bucket", {
        count_name: ("count", F.lit(1)),
        "__speed_sum": ("sum", speed),
        total_name: ("sum", distance),
    })
    return (out.withColumn(mean_name, F.col("__speed_sum") / F.col(count_name))
            .drop("__speed_sum"))


def placeholder_distance(latitude: Column, longitude: Column) -> Column:
    """The statistics job's per-ping 'distance': the norm of the coordinate pair."""
    return F.sqrt(latitude * latitude + longitude * longitude)


def report_line(taxi_id: Column, avg_speed: Column, total_distance: Column) -> Column:
    """'TaxiId: <id>, AvgSpeed: <mean>, TotalDistance: <total>' with two decimals each."""
    return F.concat(F.lit("TaxiId: "), taxi_id, F.lit(", AvgSpeed: "), two_decimals(avg_speed),
                    F.lit(", TotalDistance: "), two_decimals(total_distance))
