"""Declared schemas of every layer: source extracts, stage, temp, reject, target.

Nothing is inferred. Readers get these schemas, writers select these columns
in this order, so files bind by name and position alike.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _schema(spec: str) -> StructType:
    """Build a schema from ``"name TYPE, name TYPE"`` (importable without a session)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# ---- source entities (the extract files hold these columns, in this order) ----
COMPANY = _schema(
    "cu_id BIGINT, name STRING, supplier_flag STRING, login_name STRING, country STRING, location STRING"
)
CUSTOMER = _schema(
    "do_id BIGINT, first_name STRING, full_name STRING, last_name STRING, dob DATE, "
    "login_name STRING, country STRING, location STRING"
)
PRODUCT = _schema("prod_id BIGINT, description STRING, department STRING, class STRING")
PRICE = _schema("row_id BIGINT, cu_id BIGINT, prod_id BIGINT, unit_price DOUBLE, supplier_flag STRING")
ORDER = _schema(
    "order_num BIGINT, parent_order_num BIGINT, order_type STRING, buyer BIGINT, seller BIGINT, "
    "prod_id BIGINT, ordered_by BIGINT, qty DOUBLE, unit_price DOUBLE, total_amount DOUBLE, "
    "order_date DATE, shipping_address STRING, delivery_contact STRING, delivery_status STRING, "
    "delivered_date DATE, last_update_dt DATE"
)

# ---- landed inputs ----
ACCESS_LOG = _schema("file_name STRING, line STRING, received_at TIMESTAMP")
RUN_LEDGER = _schema(
    "batch_id BIGINT, job_id BIGINT, job_name STRING, run_date DATE, strt_tms TIMESTAMP_NTZ, "
    "end_tms TIMESTAMP_NTZ, status STRING, error_message STRING, bookmark STRING, logfile STRING, "
    "phase STRING"
)
JOB_REGISTRY = _schema(
    "job_id BIGINT, job_name STRING, job_frequency STRING, load_type STRING, phase STRING"
)

# ---- stage: the staged web log keeps every field as text ----
STAGE_WEB_LOG = _schema(
    "ip STRING, identity STRING, username STRING, time STRING, time_zone STRING, request STRING, "
    "status STRING, size STRING, referer STRING, agent STRING"
)

# ---- temp: resolved rows between lookup and merge ----
RESOLVED_ORDER = _schema(
    "order_num BIGINT, parent_order_num BIGINT, order_type STRING, buyer_key BIGINT, buyer BIGINT, "
    "seller_key BIGINT, seller BIGINT, prod_key BIGINT, prod_id BIGINT, ordered_by BIGINT, "
    "qty DOUBLE, unit_price DOUBLE, total_amount DOUBLE, order_date DATE, shipping_address STRING, "
    "delivery_contact STRING, delivery_status STRING, delivered_date DATE"
)
RESOLVED_PRICE = _schema(
    "cu_key BIGINT, cu_id BIGINT, prod_key BIGINT, prod_id BIGINT, unit_price DOUBLE, supplier_flag STRING"
)

AUDIT_NTZ = "rcd_insert_dt TIMESTAMP_NTZ, rcd_update_dt TIMESTAMP_NTZ"

# ---- target ----
COMPANY_DIM = _schema(
    "cu_key BIGINT, cu_id BIGINT, name STRING, supplier_flag STRING, login_name STRING, "
    f"country STRING, location STRING, current_flg STRING, {AUDIT_NTZ}"
)
CUSTOMER_DIM = _schema(
    "do_key BIGINT, do_id BIGINT, first_name STRING, full_name STRING, last_name STRING, dob DATE, "
    f"login_name STRING, country STRING, location STRING, current_flg STRING, {AUDIT_NTZ}"
)
PRODUCT_DIM = _schema(
    "prod_key BIGINT, prod_id BIGINT, description STRING, department STRING, class STRING, "
    f"current_flg STRING, {AUDIT_NTZ}"
)
PRICE_HISTORY = _schema(
    "row_key BIGINT, cu_key BIGINT, from_date DATE, to_date DATE, cu_id BIGINT, prod_key BIGINT, "
    f"prod_id BIGINT, unit_price DOUBLE, supplier_flag STRING, {AUDIT_NTZ}"
)
ORDER_FACT = StructType(
    [StructField("order_key", LongType())]
    + list(RESOLVED_ORDER.fields)
    + [StructField("rcd_insert_dt", TimestampNTZType()), StructField("rcd_update_dt", TimestampNTZType())]
)
WEB_LOG_FACT = _schema(
    "ip STRING, identity STRING, username STRING, time TIMESTAMP, tz_offset STRING, request STRING, "
    "status STRING, size STRING, referer STRING, agent STRING, rcd_insert_dt TIMESTAMP, "
    "rcd_update_dt TIMESTAMP"
)
CALENDAR = _schema(
    "id DATE, day_ky STRING, month_ky STRING, month_desc STRING, month_start_date DATE, "
    "month_end_date DATE, quarter_ky STRING, year_ky INT, half_year_ky STRING, day_start_time STRING, "
    "day_end_time STRING, open_close_cd INT, row_insrt_tms TIMESTAMP_NTZ, row_updt_tms TIMESTAMP_NTZ"
)
LOG_QUARANTINE = _schema("file_name STRING, line STRING, reason STRING")


def with_reason(schema: StructType) -> StructType:
    """A reject table: the rejected rows' columns plus ``reject_reason``."""
    return StructType(list(schema.fields) + [StructField("reject_reason", StringType())])


# Layer name -> table name -> schema. ``create_layer_tables`` makes these.
LAYERS: dict[str, dict[str, StructType]] = {
    "stage": {
        "stg_company": COMPANY,
        "stg_customer": CUSTOMER,
        "stg_product": PRODUCT,
        "stg_price": PRICE,
        "stg_orders": ORDER,
        "stg_web_log": STAGE_WEB_LOG,
    },
    "temp": {
        "tmp_orders_f": RESOLVED_ORDER,
        "tmp_price": RESOLVED_PRICE,
    },
    "rej": {
        "rej_company": with_reason(COMPANY),
        "rej_customer": with_reason(CUSTOMER),
        "rej_product": with_reason(PRODUCT),
        "rej_price": with_reason(PRICE),
        "rej_orders_f": with_reason(ORDER),
        "rej_web_log": LOG_QUARANTINE,
    },
    "target": {
        "company_dim": COMPANY_DIM,
        "customer_dim": CUSTOMER_DIM,
        "product_dim": PRODUCT_DIM,
        "price_history": PRICE_HISTORY,
        "order_fact": ORDER_FACT,
        "web_log_fact": WEB_LOG_FACT,
        "calendar": CALENDAR,
        "run_ledger": RUN_LEDGER,
        "job_registry": JOB_REGISTRY,
    },
}

__all__ = [
    "ACCESS_LOG", "CALENDAR", "COMPANY", "COMPANY_DIM", "CUSTOMER", "CUSTOMER_DIM", "JOB_REGISTRY",
    "LAYERS", "LOG_QUARANTINE", "ORDER", "ORDER_FACT", "PRICE", "PRICE_HISTORY", "PRODUCT",
    "PRODUCT_DIM", "RESOLVED_ORDER", "RESOLVED_PRICE", "RUN_LEDGER", "STAGE_WEB_LOG",
    "WEB_LOG_FACT", "with_reason", "BooleanType", "DateType", "DoubleType", "IntegerType",
    "TimestampType",
]
