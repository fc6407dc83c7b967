"""Declared schemas of the tables the jobs read and write.

Quantities and money are ``decimal(18,4)`` so sums do not depend on order;
percentages and lab values are doubles on a 0-100 scale; timestamps carry no
zone. Nothing is inferred on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()
I = T.IntegerType()
L = T.LongType()
F64 = T.DoubleType()
DEC = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMMERCIAL_NAME = _struct(
    ("idx", I), ("country", S), ("commercial_name", S), ("registration_status", S),
    ("is_default", B), ("registration_number", S))

FORECAST_ITEM = _struct(
    ("idx", I), ("seed_variety", S), ("last_year_qty", DEC), ("last_year_amount", DEC),
    ("suggested_qty", DEC), ("suggested_price", DEC), ("expected_amount", DEC),
    ("confidence_level", S))

TARGET_ITEM = _struct(
    ("idx", I), ("seed_variety", S), ("seed_crop", S), ("month", S), ("target_qty", DEC),
    ("target_amount", DEC), ("actual_qty", DEC), ("actual_amount", DEC))

STOCK_ENTRY_ITEM = _struct(
    ("idx", I), ("item_code", S), ("qty", DEC), ("s_warehouse", S), ("t_warehouse", S),
    ("batch_no", S), ("is_finished_item", B))

ORDER_ITEM = _struct(("idx", I), ("item_code", S), ("qty", DEC), ("rate", DEC))

DELIVERY_ITEM = _struct(
    ("idx", I), ("item_code", S), ("batch_no", S), ("qty", DEC), ("warehouse", S),
    ("sales_order", S), ("order_idx", I))

MEMBER = _struct(("member_code", S), ("member_name", S), ("details", S))

SCHEMAS: dict[str, T.StructType] = {
    "seed_class": _struct(
        ("code", S), ("class_name", S), ("level", S), ("seed_crop", S), ("seed_segment", S),
        ("scientific_name", S)),
    "fiscal_year": _struct(
        ("name", S), ("year_start_date", D), ("year_end_date", D), ("is_short_year", B)),
    "seed_variety": _struct(
        ("name", S), ("variety_identifier", S), ("variety_code", S), ("variety_name", S),
        ("lifecycle_stage", S), ("linked_item", S), ("seed_crop", S), ("seed_segment", S),
        ("seed_subsegment", S), ("resistances", S), ("vigor", S), ("plant_habit", S),
        ("cultivation_environment", S), ("plant_characteristics", S),
        ("fruit_characteristics", S), ("default_commercial_name", S), ("image", S),
        ("commercial_names", T.ArrayType(COMMERCIAL_NAME)), ("modified", TS)),
    "stock_item": _struct(
        ("item_code", S), ("item_name", S), ("item_group", S), ("description", S),
        ("stock_uom", S), ("is_stock_item", B), ("has_batch_no", B), ("create_new_batch", B),
        ("disabled", B)),
    "seed_batch": _struct(
        ("name", S), ("batch_id", S), ("item", S), ("seed_vigor", S), ("treatment_name", S),
        ("germination_percent", F64), ("purity_percent", F64), ("moisture_percent", F64),
        ("lab_test_date", D), ("next_retest_date", D), ("is_organic", B),
        ("is_chemically_treated", B), ("is_pelleted", B), ("is_primed", B), ("is_coated", B),
        ("is_gspp", B), ("creation", TS)),
    "stock_ledger": _struct(
        ("entry_id", L), ("posting_datetime", TS), ("item_code", S), ("batch_no", S),
        ("warehouse", S), ("company", S), ("actual_qty", DEC), ("is_cancelled", B),
        ("voucher_type", S), ("voucher_no", S), ("creation", TS)),
    "farm_customer": _struct(
        ("name", S), ("customer_name", S), ("customer_group", S), ("territory", S),
        ("sales_agent_code", S), ("farming_type", S), ("influence_level", S),
        ("customer_grade", S), ("is_cooperative", B), ("members", T.ArrayType(MEMBER))),
    "invoice_line": _struct(
        ("invoice", S), ("idx", I), ("docstatus", I), ("company", S), ("customer", S),
        ("territory", S), ("posting_date", D), ("is_return", B), ("cooperative_member", S),
        ("item_code", S), ("batch_no", S), ("qty", DEC), ("amount", DEC), ("modified", TS)),
    "sales_forecast": _struct(
        ("name", S), ("naming_series", S), ("fiscal_year", S), ("sales_person", S),
        ("customer", S), ("docstatus", I), ("total_suggested_qty", DEC),
        ("total_expected_amount", DEC), ("notes", S), ("amended_from", S), ("modified", TS),
        ("forecast_items", T.ArrayType(FORECAST_ITEM))),
    "target_plan": _struct(
        ("name", S), ("naming_series", S), ("fiscal_year", S), ("target_for", S),
        ("target_entity", S), ("currency", S), ("status", S), ("docstatus", I),
        ("total_target_qty", DEC), ("total_target_amount", DEC), ("total_actual_qty", DEC),
        ("total_actual_amount", DEC), ("achievement_percent", F64), ("amended_from", S),
        ("modified", TS), ("target_items", T.ArrayType(TARGET_ITEM))),
    "processing_run": _struct(
        ("name", S), ("naming_series", S), ("operation_type", S), ("posting_date", D),
        ("company", S), ("warehouse", S), ("input_item", S), ("input_batch", S),
        ("input_qty", DEC), ("output_item", S), ("output_batch", S), ("auto_create_batch", B),
        ("output_qty", DEC), ("waste_qty", DEC), ("loss_percent", F64), ("stock_entry", S),
        ("notes", S), ("amended_from", S), ("docstatus", I), ("seq", L)),
    "stock_entry": _struct(
        ("name", S), ("doctype", S), ("stock_entry_type", S), ("company", S),
        ("posting_date", D), ("docstatus", I), ("seed_processing", S), ("modified", TS),
        ("items", T.ArrayType(STOCK_ENTRY_ITEM))),
    "sales_order": _struct(
        ("name", S), ("company", S), ("customer", S), ("transaction_date", D), ("delivery_date", D),
        ("docstatus", I), ("cooperative_member", S), ("modified", TS), ("items", T.ArrayType(ORDER_ITEM))),
    "delivery_note": _struct(
        ("name", S), ("company", S), ("customer", S), ("posting_date", D), ("docstatus", I),
        ("is_return", B), ("cooperative_member", S), ("modified", TS), ("items", T.ArrayType(DELIVERY_ITEM))),
}
# The field depots keep a ledger of the same form.
SCHEMAS["depot_ledger"] = SCHEMAS["stock_ledger"]

# Violations of every check share one shape.
VIOLATION = _struct(
    ("table", S), ("name", S), ("idx", I), ("rule", S), ("severity", S), ("message", S))

# Allowed values of the declared select fields, in their declared order.
LIFECYCLE_STAGES = ["R&D", "Trial", "Commercial", "Phase Out", "Dropped"]
OPERATION_TYPES = ["Cleaning", "Grading", "Priming", "Pelleting", "Chemical Treatment", "Packaging"]
TARGET_FOR = ["Company", "Customer", "Territory", "Sales Person"]
PLAN_STATUSES = ["Draft", "Internal Proposal", "Submitted to HQ", "HQ Approved", "Rejected"]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]
