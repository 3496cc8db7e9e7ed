"""Socioeconomic indicator reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.text import code_prefix, fold_key


def indicator_district_summary(indicator_readings: DataFrame) -> DataFrame:
    """Per district and indicator: municipalities reporting, mean, minimum and maximum.

    Exactly repeated readings count once.  Indicators compare ignoring case
    and trailing spaces and show their smallest spelling; only non-null
    values count.
    """
    readings = indicator_readings.distinct()
    reported = F.when(F.col("value").isNotNull(), F.col("mun_code"))
    return (readings
            .groupBy(code_prefix("mun_code", 2).alias("district_code"),
                     fold_key("indicator").alias("__ind"))
            .agg(F.min("indicator").alias("indicator"),
                 F.count_distinct(reported).alias("municipalities"),
                 F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .select("district_code", "indicator", "municipalities", "mean_value", "min_value",
                    "max_value"))
