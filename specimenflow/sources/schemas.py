"""Table schema definitions and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# The first column of each table is its key; ``code_lists`` has the composite key (id, kind).
REQUIRED_COLUMNS = {
    "specimens": {
        "id": "bigint",
        "inventory_id": "string",
        "top_specimen_id": "bigint",
        "specimen_type_id": "bigint",
        "collection_event_id": "bigint",
        "current_center_id": "bigint",
        "activity_status_id": "int",
        "created_at": "timestamp_ntz",
        "quantity": "decimal(20,10)",
    },
    "code_lists": {
        "id": "bigint",
        "kind": "string",
        "name": "string",
        "name_short": "string",
    },
    "collection_events": {
        "id": "bigint",
        "patient_id": "bigint",
        "visit_number": "int",
    },
    "patients": {"id": "bigint", "pnumber": "string", "study_id": "bigint"},
    "specimen_positions": {
        "specimen_id": "bigint",
        "container_id": "bigint",
        "position_string": "string",
    },
    "containers": {
        "id": "bigint",
        "label": "string",
        "top_container_id": "bigint",
        "container_type_id": "bigint",
    },
    "dispatches": {"id": "bigint"},
    "dispatch_specimens": {
        "id": "bigint",
        "dispatch_id": "bigint",
        "specimen_id": "bigint",
    },
    "event_attrs": {"id": "bigint", "collection_event_id": "bigint"},
    "pull_requests": {
        "request_id": "bigint",
        "study_num": "string",
        "collection_date": "string",
    },
    "pull_patients": {"pnumber": "string"},
    "delete_keys": {"seq": "bigint", "inventory_id": "string"},
    "site_patients": {"id": "bigint", "pnumber": "string"},
    "site_visits": {
        "id": "bigint",
        "site_patient_id": "bigint",
        "drawn_on": "date",
        "inventory_id": "string",
        "weight_kg": "string",
        "kit_lot": "string",
    },
    "patient_reviews": {
        "id": "bigint",
        "patient_a_id": "bigint",
        "patient_b_id": "bigint",
        "same_person": "boolean",
    },
}

# Columns that only some jobs read. Their types are validated when they are present.
OPTIONAL_COLUMNS = {
    "specimens": {
        "parent_specimen_id": "bigint",
        "original_collection_event_id": "bigint",
        "processing_event_id": "bigint",
        "origin_info_id": "bigint",
        "version": "int",
    },
    "containers": {"parent_container_id": "bigint", "capacity": "int"},
    "dispatches": {
        "sender_center_id": "bigint",
        "receiver_center_id": "bigint",
        "packed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "event_attrs": {"attr_name": "string", "attr_value": "string"},
    "pull_requests": {"count_text": "string"},
    "site_patients": {"study_id": "bigint", "center_id": "bigint"},
}

# Maps each table's foreign key columns to the table or code list they reference.
REFERENCES = {
    "specimens": {
        "top_specimen_id": "specimens",
        "specimen_type_id": "specimen_type",
        "collection_event_id": "collection_events",
        "current_center_id": "center",
        "parent_specimen_id": "specimens",
        "original_collection_event_id": "collection_events",
    },
    "collection_events": {"patient_id": "patients"},
    "patients": {"study_id": "study"},
    "specimen_positions": {"specimen_id": "specimens", "container_id": "containers"},
    "containers": {
        "top_container_id": "containers",
        "container_type_id": "container_type",
        "parent_container_id": "containers",
    },
    "dispatches": {"sender_center_id": "center", "receiver_center_id": "center"},
    "dispatch_specimens": {"dispatch_id": "dispatches", "specimen_id": "specimens"},
    "event_attrs": {"collection_event_id": "collection_events"},
}

NIGHTLY_INPUTS = ("pull_requests", "pull_patients", "delete_keys")
JOB_INPUTS = (*NIGHTLY_INPUTS, "site_patients", "site_visits", "patient_reviews")
INVENTORY_TABLES = tuple(name for name in REQUIRED_COLUMNS if name not in JOB_INPUTS)

# Narrower integers are accepted and widened because databases often use 32-bit keys.
_WIDENS_FROM = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or a column has the wrong type."""


def key_column(table: str) -> str:
    return next(iter(REQUIRED_COLUMNS[table]))


def known_columns(table: str) -> dict[str, str]:
    """Return a table's required and optional columns, mapped to their types."""
    return {**REQUIRED_COLUMNS[table], **OPTIONAL_COLUMNS.get(table, {})}


def declared_schema(table: str) -> str:
    """Return all known columns of a table as DDL, for readers that must not infer a schema."""
    return ", ".join(f"{name} {dtype}" for name, dtype in known_columns(table).items())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the table's schema and widen narrower integer types.

    Raises ``SchemaError`` on a mismatch. Extra columns pass through.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        f"{name} is missing"
        for name in REQUIRED_COLUMNS[table]
        if name not in actual_types
    ]
    casts = {}
    for name, expected_type in known_columns(table).items():
        actual_type = actual_types.get(name, expected_type)
        if actual_type in _WIDENS_FROM.get(expected_type, ()):
            casts[name] = col(name).cast(expected_type)
        elif actual_type != expected_type:
            errors.append(f"{name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df
