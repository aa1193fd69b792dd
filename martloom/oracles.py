"""Reference SQL (DuckDB dialect) for the jobs whose answer SQL can state.

Each statement reads views named after the input tables and computes the
same answer in a different shape from the Spark plan; tests compare both.
The statements live beside the plans they check.
"""

from martloom.plans import dimensions, extracts, ledger, weblog

ORACLES: dict[str, str] = {
    "load_company_dim": dimensions.COMPANY_DIM_SQL,
    "load_customer_dim": dimensions.CUSTOMER_DIM_SQL,
    "load_product_dim": dimensions.PRODUCT_DIM_SQL,
    "ledger_resolve_jobs": ledger.LEDGER_RESOLVE_JOBS_SQL,
    "ledger_state": ledger.LEDGER_STATE_SQL,
    "ledger_latest_batch_rows": ledger.LEDGER_LATEST_BATCH_ROWS_SQL,
    "ledger_bounds": ledger.LEDGER_BOUNDS_SQL,
    "ledger_last_status": ledger.LEDGER_LAST_STATUS_SQL,
    "ledger_batches": ledger.LEDGER_BATCHES_SQL,
    "job_run_stats": ledger.JOB_RUN_STATS_SQL,
    "collect_web_log_files": weblog.COLLECT_WEB_LOG_FILES_SQL,
    "extract_duplicate_profile": extracts.EXTRACT_DUPLICATE_PROFILE_SQL,
}
