"""Queries with reference SQL, for the comparison tests."""

from hydrogrid.plans import accounting as ac
from hydrogrid.plans import analytics as an
from hydrogrid.plans import droughts as dr
from hydrogrid.plans import export as ex
from hydrogrid.plans import forecasts as fc
from hydrogrid.plans import ingest as ig
from hydrogrid.plans import land_jobs as lj
from hydrogrid.plans import precip_jobs as pj
from hydrogrid.plans import revisions as rv
from hydrogrid.plans import stored_products as sp
from hydrogrid.plans import streaming_jobs as sj
from hydrogrid.plans import water_balance as wb

WITH_SQL = {
    "water_balance": (wb.water_balance_table, wb.WATER_BALANCE_SQL),
    "water_balance_calendar_units": (wb.water_balance_calendar_units, wb.WATER_BALANCE_CALENDAR_UNITS_SQL),
    "water_balance_from_extract": (wb.water_balance_from_extract, wb.WATER_BALANCE_FROM_EXTRACT_SQL),
    "monthly_box_summary": (an.monthly_box_summary, an.MONTHLY_BOX_SUMMARY_SQL),
    "area_weighted_box_mean": (an.area_weighted_box_mean, an.AREA_WEIGHTED_BOX_MEAN_SQL),
    "balance_histogram": (an.balance_histogram, an.BALANCE_HISTOGRAM_SQL),
    "coarse_grid_aggregate": (an.coarse_grid_aggregate, an.COARSE_GRID_AGGREGATE_SQL),
    "multi_box_summary": (an.multi_box_summary, an.MULTI_BOX_SUMMARY_SQL),
    "seasonal_cycle_by_box": (an.seasonal_cycle_by_box, an.SEASONAL_CYCLE_BY_BOX_SQL),
    "cell_climatology": (an.cell_climatology, an.CELL_CLIMATOLOGY_SQL),
    "monthly_anomaly": (an.monthly_anomaly, an.MONTHLY_ANOMALY_SQL),
    "annual_cell_balance": (an.annual_cell_balance, an.ANNUAL_CELL_BALANCE_SQL),
    "wettest_month_per_cell": (an.wettest_month_per_cell, an.WETTEST_MONTH_PER_CELL_SQL),
    "latest_availability": (an.latest_availability, an.LATEST_AVAILABILITY_SQL),
    "month_over_month_change": (an.month_over_month_change, an.MONTH_OVER_MONTH_CHANGE_SQL),
    "rolling_12m_precipitation": (an.rolling_12m_precipitation, an.ROLLING_12M_PRECIPITATION_SQL),
    "deficit_episodes": (an.deficit_episodes, an.DEFICIT_EPISODES_SQL),
    "dry_spell_longest": (an.dry_spell_longest, an.DRY_SPELL_LONGEST_SQL),
    "precip_trend_per_cell": (an.precip_trend_per_cell, an.PRECIP_TREND_PER_CELL_SQL),
    "forcing_vs_satellite_correlation": (an.forcing_vs_satellite_correlation, an.FORCING_VS_SATELLITE_CORRELATION_SQL),
    "precip_rank_percentile": (an.precip_rank_percentile, an.PRECIP_RANK_PERCENTILE_SQL),
    "availability_percentiles": (an.availability_percentiles, an.AVAILABILITY_PERCENTILES_SQL),
    "top_driest_cells": (an.top_driest_cells, an.TOP_DRIEST_CELLS_SQL),
    "neighbour_smoothing": (an.neighbour_smoothing, an.NEIGHBOUR_SMOOTHING_SQL),
    "dry_region_components": (an.dry_region_components, an.DRY_REGION_COMPONENTS_SQL),
    "per_cell_custom_recurrence": (an.per_cell_custom_recurrence, an.PER_CELL_CUSTOM_RECURRENCE_SQL),
    "annual_cap_spill": (an.annual_cap_spill, an.ANNUAL_CAP_SPILL_SQL),
    "aridity_index": (an.aridity_index, an.ARIDITY_INDEX_SQL),
    "land_latest_version": (lj.land_latest_version, lj.LAND_LATEST_VERSION_SQL),
    "duplicate_key_report": (lj.duplicate_key_report, lj.DUPLICATE_KEY_REPORT_SQL),
    "granule_row_profile": (lj.granule_row_profile, lj.GRANULE_ROW_PROFILE_SQL),
    "late_granule_rows": (lj.late_granule_rows, lj.LATE_GRANULE_ROWS_SQL),
    "republish_diff": (lj.republish_diff, lj.REPUBLISH_DIFF_SQL),
    "soil_temperature_profile": (lj.soil_temperature_profile, lj.SOIL_TEMPERATURE_PROFILE_SQL),
    "snow_months_per_year": (lj.snow_months_per_year, lj.SNOW_MONTHS_PER_YEAR_SQL),
    "energy_balance_residual": (lj.energy_balance_residual, lj.ENERGY_BALANCE_RESIDUAL_SQL),
    "land_long_format": (lj.land_long_format, lj.LAND_LONG_FORMAT_SQL),
    "land_variable_stats": (lj.land_variable_stats, lj.LAND_VARIABLE_STATS_SQL),
    "quarantine_invalid_land": (lj.quarantine_invalid_land, lj.QUARANTINE_INVALID_LAND_SQL),
    "precip_time_repair": (pj.precip_time_repair, pj.PRECIP_TIME_REPAIR_SQL),
    "coverage_report": (pj.coverage_report, pj.COVERAGE_REPORT_SQL),
    "unmatched_cells": (pj.unmatched_cells, pj.UNMATCHED_CELLS_SQL),
    "precip_source_agreement": (pj.precip_source_agreement, pj.PRECIP_SOURCE_AGREEMENT_SQL),
    "gap_filled_precipitation": (pj.gap_filled_precipitation, pj.GAP_FILLED_PRECIPITATION_SQL),
    "liquid_precipitation_split": (pj.liquid_precipitation_split, pj.LIQUID_PRECIPITATION_SPLIT_SQL),
    "quarantine_invalid_extract": (pj.quarantine_invalid_extract, pj.QUARANTINE_INVALID_EXTRACT_SQL),
    "extract_quality_summary": (pj.extract_quality_summary, pj.EXTRACT_QUALITY_SUMMARY_SQL),
    "dense_granule_validation": (ig.dense_granule_validation, ig.DENSE_GRANULE_VALIDATION_SQL),
    "extract_precipitation": (ig.extract_precipitation, ig.EXTRACT_PRECIPITATION_SQL),
    "ingest_land": (ig.ingest_land, ig.INGEST_LAND_SQL),
    "ingest_precipitation": (ig.ingest_precipitation, ig.INGEST_PRECIPITATION_SQL),
    "slim_export_land": (ex.slim_export_land, ex.SLIM_EXPORT_LAND_SQL),
    "slim_export_precip": (ex.slim_export_precip, ex.SLIM_EXPORT_PRECIP_SQL),
    "water_balance_incremental": (sj.water_balance_incremental, sj.WATER_BALANCE_INCREMENTAL_SQL),
    "stream_water_balance": (sj.stream_water_balance, sj.STREAM_WATER_BALANCE_SQL),
    "stream_availability": (sj.stream_availability, sj.STREAM_AVAILABILITY_SQL),
    "stream_precip_monthly_totals": (sj.stream_precip_monthly_totals, sj.STREAM_PRECIP_MONTHLY_TOTALS_SQL),
    "stream_catalog_upsert": (sj.stream_catalog_upsert, sj.STREAM_CATALOG_UPSERT_SQL),
    "stream_extract_quarantine": (sj.stream_extract_quarantine, sj.STREAM_EXTRACT_QUARANTINE_SQL),
    "stream_granule_ingest": (sj.stream_granule_ingest, sj.STREAM_GRANULE_INGEST_SQL),
    "rainfall_bias_correction": (fc.rainfall_bias_correction, fc.RAINFALL_BIAS_CORRECTION_SQL),
    "water_budget_closure": (lj.water_budget_closure, lj.WATER_BUDGET_CLOSURE_SQL),
    "delivered_row_accounting": (ac.delivered_row_accounting, ac.DELIVERED_ROW_ACCOUNTING_SQL),
    "raw_file_reconciliation": (ac.raw_file_reconciliation, ac.RAW_FILE_RECONCILIATION_SQL),
    "expected_file_report": (ac.expected_file_report, ac.EXPECTED_FILE_REPORT_SQL),
    "water_balance_bucketed": (sp.water_balance_bucketed, sp.WATER_BALANCE_BUCKETED_SQL),
    "land_in_named_boxes": (sp.land_in_named_boxes, sp.LAND_IN_NAMED_BOXES_SQL),
    "drought_events": (dr.drought_events, dr.DROUGHT_EVENTS_SQL),
    "reprocessing_impact": (rv.reprocessing_impact, rv.REPROCESSING_IMPACT_SQL),
    "granule_mosaic": (ig.granule_mosaic, ig.GRANULE_MOSAIC_SQL),
}
