"""Tests that a release matches its load SQL chained with the SQL of its derived table."""

import pytest

from cifrario.plans import releases
from cifrario.plans.supermarkets import deflation
from cifrario.sources.inputs import Inputs
from cifrario.specification import build_expected_sql
from tests.comparison import assert_matches_sql


def build_chained_sql(
    load_query: str, transform_sql: str, table: str, derived_query: str
) -> str:
    """Build `derived_query` SQL with `table` replaced by `transform_sql` over `load_query`."""
    return (
        f"WITH loaded AS ({build_expected_sql(load_query)}), {table} AS ({transform_sql})"
        f" SELECT * FROM ({build_expected_sql(derived_query)})"
    )


def test_activity_release_matches_chained_sql(spark, tables):
    ranking_sql = build_chained_sql(
        "activity_sheet_load",
        "SELECT libro_id AS id_area, 'emae' AS indicador, * FROM loaded WHERE medida = 'indice'",
        "series_mensuales",
        "activity_snapshot_ranking",
    )
    sql = f"""
        SELECT * FROM ({ranking_sql}) LEFT JOIN (
          SELECT libro_id AS id_area,
            last(valor ORDER BY fecha) FILTER (medida = 'variacion_mensual') AS general_mensual,
            last(valor ORDER BY fecha) FILTER (medida = 'variacion_interanual')
              AS general_interanual
          FROM ({build_expected_sql("activity_sheet_load")}) GROUP BY libro_id
        ) USING (id_area)"""
    bulletin_df = releases.activity_release(spark, tables).withColumnRenamed(
        "libro_id", "id_area"
    )
    assert assert_matches_sql(bulletin_df.drop("periodo"), sql, tables) > 0


@pytest.mark.parametrize(
    "job",
    [
        releases.publish_employment,
        releases.publish_supermarkets,
        releases.publish_activity,
    ],
)
def test_skips_rebuild_without_new_data(spark, small_tables, store, job):
    inputs = Inputs(spark, small_tables)
    assert job(inputs, store).bulletin_due
    assert not job(inputs, store).loaded


def test_rerun_writes_export_missed_by_interrupted_run(
    spark, small_tables, store, monkeypatch
):
    inputs = Inputs(spark, small_tables)
    with monkeypatch.context() as patch:
        patch.setattr(deflation, "export_series", lambda *_: None)
        releases.publish_supermarkets(inputs, store)
    releases.publish_supermarkets(inputs, store)
    assert store.has(deflation.HOME_TOTALS_EXPORT)
