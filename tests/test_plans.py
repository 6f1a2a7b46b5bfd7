"""Physical plans: filters reach the scan, no Python UDFs, one shuffle for numbering."""

from __future__ import annotations

from anemo.plans import clustering, station


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_filter_is_pushed_to_parquet(spark, sf001):
    plan = _plan(station.clean_row_count_job(spark, sf001))
    assert "EqualTo(station_id,92)" in plan and "IsNotNull(air_pressure)" in plan
    assert "ReadSchema: struct<station_id:int,air_pressure:double" in plan


def test_jobs_have_no_python_udfs(spark, sf001):
    for df in (
        station.row_numbers_all_stations_job(spark, sf001),
        clustering.standardize_job(spark, sf001),
        clustering.kmeans_assign_job(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_numbering_does_not_window_by_station(spark, sf001):
    plan = _plan(station.row_numbers_all_stations_job(spark, sf001))
    # rows are numbered within slices of a station, never within a whole one
    assert "row_number() windowspecdefinition(_nr_group" in plan
    assert "row_number() windowspecdefinition(station_id" not in plan
