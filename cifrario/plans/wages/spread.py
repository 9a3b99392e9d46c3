"""Distribution of mean wages across departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, get, percentile_approx, year

from cifrario.sources.inputs import Inputs

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of each quantile is about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def compute_wage_percentiles(panel_df: DataFrame) -> DataFrame:
    """Approximate percentiles of positive wages by scope, sector and year, without deduplicating."""
    percentiles = percentile_approx("w_mean", list(QUANTILES.values()), SKETCH_ACCURACY)
    return (
        panel_df.filter("clae2 IS NOT NULL AND w_mean > 0")
        .groupBy("ambito", "clae2", year("fecha").alias("anio"))
        .agg(count("*").alias("filas"), percentiles.alias("_wages"))
        .withColumns(
            {name: get("_wages", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("_wages")
    )


def approx_wage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p10, p50 and p90 of department wages by scope, sector and year."""
    return compute_wage_percentiles(Inputs(spark, data_dir).table("dp_empleo"))
