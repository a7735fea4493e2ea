"""Declared schemas of the freight tables.

Money is decimal(15,2); process and issue times are wall-clock
``timestamp_ntz``; codes stay text.  ``read_table`` checks a source against
these before any work is planned on it.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shipment": _schema(
        ("id", T.LongType()),
        ("ts", T.TimestampNTZType()),
        ("status", T.StringType()),
        ("branch_id", T.LongType()),
        ("business_type_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("waybill_id", T.LongType()),
        ("receivable_id", T.LongType()),
        ("amount_receivable", MONEY),
        ("note", T.StringType()),
    ),
    "road_leg": _schema(
        ("id", T.LongType()),
        ("shipment_id", T.LongType()),
        ("plate", T.StringType()),
        ("leg_total", MONEY),
    ),
    "charge": _schema(
        ("shipment_id", T.LongType()),
        ("component_id", T.LongType()),
        ("amount", MONEY),
    ),
    "waybill": _schema(
        ("id", T.LongType()),
        ("waybill_no", T.LongType()),
        ("branch_id", T.LongType()),
        ("issued_at", T.TimestampNTZType()),
        ("access_key", T.StringType()),
    ),
    "installment": _schema(
        ("id", T.LongType()),
        ("receivable_id", T.LongType()),
        ("due_date", T.DateType()),
        ("amount", MONEY),
    ),
    "invoice_installment": _schema(
        ("invoice_id", T.LongType()),
        ("installment_id", T.LongType()),
    ),
    "tracker_trip": _schema(
        ("row_no", T.LongType()),
        ("trip_id", T.StringType()),
        ("plate", T.StringType()),
        ("started_at", T.TimestampNTZType()),
        ("status", T.StringType()),
    ),
    "branch": _schema(
        ("id", T.LongType()),
        ("tax_id", T.StringType()),
        ("name", T.StringType()),
    ),
    "business_type": _schema(
        ("id", T.LongType()),
        ("name", T.StringType()),
    ),
    "party": _schema(
        ("id", T.LongType()),
        ("trade_name", T.StringType()),
        ("tax_id", T.StringType()),
        ("person_kind", T.StringType()),
    ),
    "vehicle": _schema(
        ("id", T.LongType()),
        ("plate", T.StringType()),
    ),
    "vehicle_assignment": _schema(
        ("vehicle_id", T.LongType()),
        ("business_type_id", T.LongType()),
        ("valid_from", T.DateType()),
        ("valid_to", T.DateType()),
    ),
    "shipment_config": _schema(
        ("id", T.LongType()),
        ("name", T.StringType()),
    ),
    "shipment_config_link": _schema(
        ("shipment_id", T.LongType()),
        ("config_id", T.LongType()),
    ),
}

# How shipments were entered; read in place, not landed with the operational tables.
CONFIG_TABLES = ("shipment_config", "shipment_config_link")
TABLES = tuple(name for name in SCHEMAS if name not in CONFIG_TABLES)


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType | None = None) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    declared = declared or SCHEMAS[name]
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
