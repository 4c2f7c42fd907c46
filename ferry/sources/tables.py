"""Reading the migration's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; with ``columns`` only those are read (the scan prunes the rest)."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


# Declared schemas of the migration's tables (DDL strings). Reads with a declared schema fail
# loudly when a landed file disagrees instead of silently changing types downstream.
MIGRATION_TABLES = {
    "src_accounts": "account_id bigint, full_name string, email string, phone string, ssn string, gender string, birth_date string, country_code string, balance_text string, credit_limit bigint, status string, referrer_id bigint, notes string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "tgt_accounts": "account_id bigint, full_name string, email string, country_code string, balance decimal(18,2), status string, created_at timestamp_ntz, migrated_at timestamp_ntz",
    "tgt_payments": "payment_id bigint, account_id bigint, amount decimal(18,2), currency string, method string, status string, paid_at timestamp_ntz, migrated_at timestamp_ntz",
    "payments_src": "payment_id bigint, account_id bigint, amount double, currency string, paid_at timestamp_ntz, method string, card_number string, memo string, status string",
    "change_log": "event_id bigint, session_id bigint, event_type string, table_name string, event_position string, seq bigint, pk_values string, before_image string, after_image string, captured_at timestamp_ntz, replayed boolean, replayed_at timestamp_ntz, replay_error string",
    "migration_jobs": "job_id bigint, tenant_id bigint, job_name string, source_engine string, target_engine string, status string, total_rows bigint, config string, created_at timestamp_ntz, started_at timestamp_ntz, completed_at timestamp_ntz",
    "chunk_runs": "chunk_id bigint, job_id bigint, table_name string, pk_start bigint, pk_end bigint, status string, retry_count int, max_retries int, rows_processed bigint, checksum string, duration_ms bigint, started_at timestamp_ntz, completed_at timestamp_ntz, last_heartbeat timestamp_ntz, last_error string, worker_id string, source_row_count bigint, target_row_count bigint, validation_status string",
    "bus_events": "event_id bigint, tenant_id string, event_type string, source_service string, resource_type string, resource_id string, payload string, correlation_id string, published_at timestamp_ntz, delivered_count int",
    "audit_trail": "audit_id bigint, tenant_id bigint, user_id bigint, action string, resource_type string, resource_id string, old_value string, new_value string, ip_address string, user_agent string, status string, error_msg string, created_at timestamp_ntz",
    "catalog_snapshots": "snapshot_id bigint, connection_id bigint, table_name string, catalog_type string, data string, computed_at timestamp_ntz, expires_at timestamp_ntz",
    "mask_rules": "rule_id bigint, table_name string, column_name string, strategy string, strategy_config string, is_active boolean, created_at timestamp_ntz",
    "landed_records": "record_id bigint, file_name string, line_no bigint, format string, payload string, landed_at timestamp_ntz",
}


def columns_of(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a declared table."""
    out = []
    for part in MIGRATION_TABLES[name].split(", "):
        col, typ = part.split(" ", 1)
        out.append((col, typ))
    return out


def read_declared(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a migration table with its declared schema."""
    return spark.read.schema(MIGRATION_TABLES[name]).parquet(table_path(base_dir, name))
