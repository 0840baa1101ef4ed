"""Learning queries over the congestion history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import models as md
from roadflow.operators import onset
from roadflow.plans.readings import clean
from roadflow.plans.windows import windows
from roadflow.session import reliable_checkpoint


def predict_next_window_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each later-half window's predicted label five minutes ahead, learned on the earlier half."""
    return md.predict_next_label(reliable_checkpoint(windows(spark, data_dir)))


def forecast_station_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each later-half window's forecast mean speed fifteen minutes ahead, learned on the earlier half."""
    return md.forecast_speed(reliable_checkpoint(windows(spark, data_dir)))


def predict_jam_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each free-flowing window's chance that its station turns slow within half an hour, and whether it did."""
    return onset.predict_jam_onset(reliable_checkpoint(windows(spark, data_dir)))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by the shape of their speed over the day (k-means), with named profiles."""
    return md.cluster_station_profiles(clean(spark, data_dir))
