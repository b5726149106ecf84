"""Each query with reference SQL returns the same rows as DuckDB running it,
on the sf0.01 release and on the small copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from kerbside.plans import hotspots, inspect, prepare, quality, reports
from kerbside.plans.sql import reference_sql
from tests.sqlcheck import assert_same

QUERIES = {
    "prepare_collisions_clean": prepare.prepare_collisions_clean,
    "collision_context": prepare.collision_context,
    "null_sentinels": prepare.nulled_vehicles,
    "normalize_keys": prepare.casualties_with_text_keys,
    "bbox_filter": prepare.collisions_in_box,
    "speed_limit_domain": prepare.collisions_speed_domain,
    "coerce_numeric": quality.numeric_text_values,
    "vehicles_first_per_key": prepare.vehicles_first_per_key,
    "casualties_first_per_key": prepare.casualties_first_per_key,
    "prepare_vehicles_enriched": prepare.prepare_vehicles_enriched,
    "prepare_casualties_enriched": prepare.prepare_casualties_enriched,
    "casualty_vehicle_type": prepare.casualty_vehicle_type,
    "vehicle_count_parity": prepare.vehicle_count_parity,
    "casualty_count_parity": prepare.casualty_count_parity,
    "distinct_children": prepare.distinct_children,
    "cleaning_audit": prepare.cleaning_audit,
    "not_null_key_check": prepare.not_null_key_check,
    "table_shapes": inspect.table_shapes,
    "sentinel_null_delta": inspect.sentinel_null_delta,
    "pk_uniqueness": inspect.pk_uniqueness,
    "duplicate_key_rows": inspect.duplicate_key_rows,
    "fk_orphans": inspect.fk_orphans,
    "range_violations": inspect.range_violations,
    "speed_membership_violations": inspect.speed_membership_violations,
    "years_present": inspect.years_present,
    "premerge_contract_summary": inspect.premerge_contract_summary,
    "inspection_issues": inspect.inspection_issues,
    "top_values": inspect.top_values,
    "column_stats": inspect.column_stats,
    "column_sizes": inspect.column_sizes,
    "columns_profile": inspect.columns_profile,
    "column_examples": inspect.column_examples,
    "table_profile": inspect.table_profile,
    "category_previews": inspect.category_previews,
    "parity_mismatch_detail": prepare.parity_mismatch_detail,
    "prepare_reconciliation": prepare.prepare_reconciliation,
    "profile_drift_by_year": quality.profile_drift_by_year,
    "yearly_severity_trend": reports.yearly_severity_trend,
    "monthly_collision_trend": reports.monthly_collision_trend,
    "ksi_casualties_by_year": reports.ksi_casualties_by_year,
    "police_force_summary": reports.police_force_summary,
    "speed_limit_severity": reports.speed_limit_severity,
    "conditions_crosstab": reports.conditions_crosstab,
    "weekday_hour_heatmap": reports.weekday_hour_heatmap,
    "vehicle_type_involvement": reports.vehicle_type_involvement,
    "driver_age_band_profile": reports.driver_age_band_profile,
    "casualty_type_severity": reports.casualty_type_severity,
    "district_year_summary": reports.district_year_summary,
    "make_model_counts": reports.make_model_counts,
    "orphan_rows_detail": quality.orphan_rows_detail,
    "duplicate_key_groups": quality.duplicate_key_groups,
    "many_to_one_violations": quality.many_to_one_violations,
    "year_consistency": quality.year_consistency,
    "casualty_vehicle_link_gaps": quality.casualty_vehicle_link_gaps,
    "date_time_validity": quality.date_time_validity,
    "code_label_coverage": quality.code_label_coverage,
    "decoded_collisions": quality.decoded_collisions,
    "late_report_summary": quality.late_report_summary,
    "police_force_quality_scorecard": quality.police_force_quality_scorecard,
    "junction_severity": reports.junction_severity,
    "casualty_age_band_trend": reports.casualty_age_band_trend,
    "hotspot_grid_cells": hotspots.hotspot_grid_cells,
    "hotspot_grid_clusters": hotspots.hotspot_grid_clusters,
    "premerge_contracts_capped": inspect.premerge_contracts_capped,
    "prepare_all": prepare.prepare_all,
    "strict_quality_gate": prepare.strict_quality_gate,
    "processed_contract_validation": prepare.processed_contract_validation,
}

SQL = reference_sql()


@pytest.mark.parametrize("release", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) & set(SQL)))
def test_query_matches_sql(spark, data_dir, release, name):
    root = f"{data_dir}/{release}"
    assert_same(QUERIES[name](spark, root), root, SQL[name])


def test_late_reports_blocks_agree(spark, data_dir):
    """Small blocks give the same flags as one block per file."""
    from kerbside.sources.tables import read_table

    col = read_table(spark, f"{data_dir}/sf0.01", "collisions", ordered=True)
    a = quality.late_reports(col, block_rows=97)
    b = quality.late_reports(col, block_rows=10_000_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plans_have_no_pair_joins_or_python(spark, data_dir, name):
    """No query plans a Cartesian product, a nested-loop join or a Python
    operator over the data."""
    df = QUERIES[name](spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "Python", "ArrowEval"):
        assert banned not in plan, banned
