"""Compare every deterministic job with its reference SQL query."""

import pytest

from orderloom.analytics import jobs as analytics
from orderloom.analytics import sql as analytics_sql
from orderloom.maintenance import jobs as maintenance
from orderloom.maintenance import sql as maintenance_sql
from orderloom.matching import jobs as matching
from orderloom.matching import sql as matching_sql
from orderloom.plans import jobs as loads
from orderloom.plans import sql as load_sql
from orderloom.quality import jobs as quality
from orderloom.quality import sql as quality_sql
from orderloom.schema import TABLES
from tests.compare import assert_valid_ids, assert_matches_sql

DETERMINISTIC_CASES = [
    (loads.load_users, load_sql.LOADED_USERS),
    (loads.load_drivers, load_sql.LOADED_DRIVERS),
    (loads.replicate_all, load_sql.CHANGES_OF_ONE_RUN),
    (loads.replicate_first_load, load_sql.ORDERS_OF_A_FIRST_LOAD),
    (loads.replicate_strict, load_sql.STRICT_RUN_STATUSES),
    (loads.assign_line_ids, load_sql.LINE_IDS),
    (loads.foreign_key_check, load_sql.MISSING_PARENTS),
    (loads.quarantine_rows, load_sql.REJECTED_ROWS),
    (loads.order_change_log, load_sql.ORDER_CHANGES),
    (loads.null_overwrites, load_sql.NULL_OVERWRITES),
    (loads.feed_row_accounting, load_sql.ROW_RECONCILIATION),
    (loads.order_state_setbacks, load_sql.ORDER_REGRESSIONS),
    (quality.clean_line_numbers, quality_sql.CONVERTED_LINE_NUMBERS),
    (quality.distinct_feed_rows, quality_sql.DEDUPLICATED_ROWS),
    (quality.address_union, quality_sql.ADDRESS_USAGE),
    (quality.feed_column_profile, quality_sql.COLUMN_PROFILE),
    (quality.primary_key_check, quality_sql.PRIMARY_KEY_VIOLATIONS),
    (quality.unique_key_check, quality_sql.UNIQUE_KEY_COLLISIONS),
    (quality.staged_conflicts, quality_sql.CONFLICTS_IN_FILES),
    (quality.lookup_misses, quality_sql.LOOKUP_MISSES),
    (quality.stored_integrity_audit, quality_sql.CONSTRAINT_REPORT),
    (quality.order_time_violations, quality_sql.TIMESTAMP_VIOLATIONS),
    (quality.file_order_sensitive_keys, quality_sql.ORDER_SENSITIVE_KEYS),
    (quality.truncation_loss, quality_sql.TRUNCATION_LOSSES),
    (quality.file_load_audit, quality_sql.FILE_TOTALS),
    (quality.resent_files, quality_sql.CROSS_FILE_DUPLICATES),
    (quality.stale_order_lines, quality_sql.WITHDRAWN_LINES),
    (quality.unreferenced_rows, quality_sql.UNREFERENCED_ROWS),
    (maintenance.user_phone_history, maintenance_sql.PHONE_VERSIONS),
    (maintenance.purge_repeated_deliveries, maintenance_sql.DEDUPLICATED_DELIVERIES),
    (maintenance.rename_addresses, maintenance_sql.RENAMED_ADDRESSES),
    (maintenance.rename_categories, maintenance_sql.ITEMS_AFTER_RENAMES),
    (maintenance.rebuild_flat_feed, maintenance_sql.DENORMALIZED_ROWS),
    (maintenance.sample_linked_subset, maintenance_sql.LINKED_SUBSET),
    (maintenance.resolve_rename_chains, maintenance_sql.FINAL_NAMES),
    (maintenance.store_address_history, maintenance_sql.STORE_ADDRESS_VERSIONS),
    (matching.address_spelling_groups, matching_sql.SPELLING_GROUPS),
    (matching.address_near_matches, matching_sql.ONE_EDIT_PAIRS),
    (matching.replacement_groups, matching_sql.SUBSTITUTE_GROUPS),
    (matching.linked_user_accounts, matching_sql.ACCOUNT_GROUPS),
    (analytics.order_totals, analytics_sql.ORDER_VALUES),
    (analytics.order_outcomes, analytics_sql.OUTCOMES),
    (analytics.store_daily_summary, analytics_sql.DAILY_STORE_SALES),
    (analytics.category_monthly_sales, analytics_sql.MONTHLY_CATEGORY_SALES),
    (analytics.top_items_per_store, analytics_sql.BEST_SELLERS),
    (analytics.delivery_handovers, analytics_sql.HANDOVERS),
    (analytics.driver_busy_time, analytics_sql.COURIER_UTILIZATION),
    (analytics.item_replacement_pairs, analytics_sql.REPLACEMENTS),
]

SIMULATION_CASES = [
    (loads.replicate_twice, load_sql.CHANGES_OF_A_RERUN),
    (loads.replicate_grown_folder, load_sql.CHANGES_OF_A_GROWN_FOLDER),
    (loads.replicate_resume, load_sql.SIZES_AROUND_A_RESTART),
    (loads.replicate_new_files_only, load_sql.CHANGES_OF_DAILY_RUNS),
    (loads.replicate_overlapping_runs, load_sql.CHANGES_OF_ONE_RUN),
    (maintenance.replay_quarantine, load_sql.CHANGES_OF_A_REPLAY),
    (maintenance.withdraw_exports, load_sql.CHANGES_OF_A_WITHDRAWAL),
]

GENERATED_ID_CASES = [
    (loads.load_addresses, load_sql.LOADED_ADDRESSES, "addresses"),
    (loads.load_categories, load_sql.LOADED_CATEGORIES, "categories"),
    (loads.load_order_items, load_sql.LOADED_ORDER_ITEMS, "order_items"),
    (loads.load_deliveries, load_sql.LOADED_DELIVERIES, "deliveries"),
    (
        loads.load_deliveries_repeatable,
        load_sql.LOADED_DELIVERIES_WITH_MATCHING_NULLS,
        "deliveries",
    ),
]

DICTIONARY_ID_CASES = [
    (loads.load_stores, load_sql.LOADED_STORES, "store_address_id", "addresses"),
    (loads.load_items, load_sql.LOADED_ITEMS, "category_id", "categories"),
    (loads.load_orders, load_sql.LOADED_ORDERS, "address_id", "addresses"),
]


def make_job_params(cases):
    return [pytest.param(*case, id=case[0].__name__) for case in cases]


@pytest.mark.parametrize(("job", "statement"), make_job_params(DETERMINISTIC_CASES))
def test_deterministic_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize(("job", "statement"), make_job_params(SIMULATION_CASES))
def test_simulation_job_matches_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), statement, odd_dir)


@pytest.mark.parametrize(
    ("job", "statement", "table"), make_job_params(GENERATED_ID_CASES)
)
def test_table_with_generated_ids_matches_sql(spark, data_dir, job, statement, table):
    result = job(spark, data_dir)
    assert_matches_sql(result.drop(TABLES[table].id_column), statement, data_dir)
    assert_valid_ids(result, table, data_dir)
