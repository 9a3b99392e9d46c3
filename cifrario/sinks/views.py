"""Named views for analysts who work in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as the session-scoped temporary view `name`, and return it."""
    df.createOrReplaceTempView(name)
    return df
