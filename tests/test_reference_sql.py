"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from faregrid.plans import audits, drift, earnings, jobs, landings, waiting
from faregrid.plans.reference_sql import reference_sql
from faregrid.streaming import jobs as stream_jobs
from faregrid.testing.compare import compare_rows, duckdb_tables

JOBS = {
    "revenue_by_day_zone": jobs.revenue_by_day_zone,
    "revenue_by_week": jobs.revenue_by_week,
    "revenue_by_month": jobs.revenue_by_month,
    "top_hour_zone_rate": jobs.top_hour_zone_rate,
    "top_zone_fare_per_mile": jobs.top_zone_fare_per_mile,
    "tip_ratio_by_payment": jobs.tip_ratio_by_payment,
    "top_zones_by_rate": jobs.top_zones_by_rate,
    "rate_heatmap": jobs.rate_heatmap,
    "rate_by_fleet": jobs.rate_by_fleet,
    "fare_per_mile_by_fleet": jobs.fare_per_mile_by_fleet,
    "rate_by_day_type": jobs.rate_by_day_type,
    "rate_by_hour": jobs.rate_by_hour,
    "price_demand_by_hour": jobs.price_demand_by_hour,
    "price_demand_by_borough_hour": jobs.price_demand_by_borough_hour,
    "speed_by_hour_borough": jobs.speed_by_hour_borough,
    "duration_percentiles": jobs.duration_percentiles,
    "demand_profile": jobs.demand_profile,
    "fleet_migration": jobs.fleet_migration,
    "trip_signatures": jobs.trip_signatures,
    "migrated_signatures": jobs.migrated_signatures,
    "fleet_migration_matrix": jobs.fleet_migration_matrix,
    "fleet_share_by_borough_month": jobs.fleet_share_by_borough_month,
    "payment_mix_by_month": jobs.payment_mix_by_month,
    "fee_breakdown_by_month": jobs.fee_breakdown_by_month,
    "revenue_by_vendor_month": jobs.revenue_by_vendor_month,
    "revenue_by_ratecode": jobs.revenue_by_ratecode,
    "passenger_count_profile": jobs.passenger_count_profile,
    "busiest_zones": jobs.busiest_zones,
    "zone_month_rate_trend": jobs.zone_month_rate_trend,
    "trips_with_zones": jobs.trips_with_zones,
    "od_flows": jobs.od_flows,
    "top_routes": jobs.top_routes,
    "duplicate_trips": jobs.duplicate_trips,
    "dedupe_staging": jobs.dedupe_staging,
    "quality_by_day": jobs.quality_by_day,
    "quality_by_fleet": jobs.quality_by_fleet,
    "unknown_zone_ids": jobs.unknown_zone_ids,
    "ingest_fleet_files": jobs.ingest_fleet_files,
    "unify_fleets": jobs.unify,
    "load_zones": jobs.load_zones,
    "conform_trips": jobs.conform,
    "fact_trips": jobs.catch_up,
    "trailing_window_metrics": jobs.trailing_window_metrics,
    "stream_load": stream_jobs.stream_load,
    "stream_ingest_fleet_files": stream_jobs.stream_ingest_fleet_files,
    "stream_revenue_by_day": stream_jobs.stream_revenue_by_day,
    "stream_hourly_pickups": stream_jobs.stream_hourly_pickups,
    "tip_share_by_zone": jobs.tip_share_by_zone,
    "airport_trip_profile": jobs.airport_trip_profile,
    "refund_lines_by_month": jobs.refund_lines_by_month,
    "zone_hour_supply_gap": jobs.zone_hour_supply_gap,
    "audited_load": audits.audited_load,
    "source_drift": drift.source_drift,
    "late_arrival_profile": landings.late_arrival_profile,
    "revenue_restatement": landings.revenue_restatement,
    "watermark_losses": landings.watermark_losses,
    "coverage_gaps": landings.coverage_gaps,
    "price_elasticity": earnings.borough_elasticities,
    "zone_earning_potential": earnings.zone_potentials,
    "income_with_waiting": waiting.hourly_income,
}


ORDERED = [
    "revenue_by_day_zone", "revenue_by_week", "revenue_by_month", "tip_ratio_by_payment",
    "top_hour_zone_rate", "top_zone_fare_per_mile", "top_zones_by_rate", "busiest_zones",
    "top_routes", "rate_heatmap", "rate_by_hour", "price_demand_by_hour",
]


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_reports_keep_their_order(spark, data_dir, name):
    source = f"{data_dir}/sf0.01"
    got = [tuple(r) for r in JOBS[name](spark, source).collect()]
    want = duckdb_tables(source).execute(reference_sql(name)).fetchall()
    diff = compare_rows(got, want, ordered=True)
    assert diff is None, diff
