"""Consistency and plausibility checks for inventory records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from specimenflow.functions.text import normal_form
from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.medians import middle_values
from specimenflow.operators.tables import union_all
from specimenflow.plans import filters, joins
from specimenflow.rules import StockRules
from specimenflow.sources.inventory import Inventory


def find_visit_mismatches(inventory: Inventory) -> DataFrame:
    """Return specimens recorded under a different visit from their top specimen.

    The export joins on the top specimen's visit and pulls join on the specimen's own, so they would
    disagree on these rows.
    """
    inventory.load(["specimens", "collection_events", "patients"])
    patient_visits = joins.get_visits_with_patient(inventory).select(
        "collection_event_id", "pnumber"
    )
    same_patient = col("own_pnumber") == col("top_pnumber")
    severity = when(same_patient, "other_visit").when(~same_patient, "other_patient")
    return (
        joins.select_specimens(inventory["specimens"])
        .transform(joins.join_top_specimen, inventory)
        .transform(filters.keep_with_top)
        .withColumnRenamed("collection_event_id", "own_event_id")
        .filter("NOT (own_event_id <=> top_event_id)")
        .join(
            patient_visits.toDF("own_event_id", "own_pnumber"), "own_event_id", "left"
        )
        .join(
            patient_visits.toDF("top_event_id", "top_pnumber"), "top_event_id", "left"
        )
        .select(
            "specimen_id",
            "inventory_id",
            "own_event_id",
            "top_event_id",
            "own_pnumber",
            "top_pnumber",
            severity.otherwise("unresolved").alias("severity"),
        )
    )


def find_export_exclusions(
    inventory: Inventory, rules: StockRules = StockRules()
) -> DataFrame:
    """Return each active specimen excluded from the export, with the first ``reason`` that applies.

    Only ``already_pulled`` is intentional; any other reason indicates a record that needs fixing.
    """
    inventory.load(joins.STOCK_TABLES)

    def add_flag(df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, lit(True))

    patients = add_flag(joins.select_patients(inventory), "has_patient").join(
        add_flag(joins.select_studies(inventory), "has_study"), "study_id", "left"
    )
    visits = add_flag(joins.select_visits(inventory), "has_visit").join(
        patients, "patient_id", "left"
    )
    top_visits = visits.withColumnRenamed("collection_event_id", "top_event_id")
    reason = when(~filters.label_allowed(rules.excluded_prefix), "already_pulled")
    for entity in ("top", "visit", "patient", "study", "type", "centre"):
        reason = reason.when(isnull(f"has_{entity}"), f"no_{entity}")
    return (
        joins.select_specimens(inventory["specimens"])
        .transform(filters.keep_active, rules.active_status)
        .transform(joins.join_storage_position, inventory)
        .transform(joins.join_top_specimen, inventory)
        .join(top_visits, "top_event_id", "left")
        .join(
            add_flag(joins.select_specimen_types(inventory), "has_type"),
            "specimen_type_id",
            "left",
        )
        .join(
            add_flag(joins.select_centres(inventory), "has_centre"), "center_id", "left"
        )
        .select("specimen_id", "inventory_id", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_inconsistent_aliquots(specimens: DataFrame) -> DataFrame:
    """Return each specimen whose aliquots total more than its quantity or were created before it."""
    aliquot_stats = (
        specimens.filter("parent_specimen_id != id")
        .groupBy(col("parent_specimen_id").alias("id"))
        .agg(
            count("*").alias("aliquot_count"),
            F.sum(when(col("quantity") > 0, col("quantity"))).alias("aliquot_quantity"),
            F.min("created_at").alias("first_made_at"),
        )
    )
    return (
        specimens.join(aliquot_stats, "id")
        .selectExpr(
            "id AS specimen_id",
            "quantity",
            "aliquot_count",
            "aliquot_quantity",
            "(quantity > 0 AND aliquot_quantity > quantity) IS TRUE AS overdrawn",
            "(first_made_at < created_at) IS TRUE AS predated",
        )
        .filter("overdrawn OR predated")
    )


def find_lookalike_identifiers(inventory: Inventory) -> DataFrame:
    """Return barcodes and patient numbers that are duplicates ignoring case, spaces and hyphens."""
    inventory.load(["specimens", "patients"])
    sources = {
        "specimen": ("specimens", "inventory_id"),
        "patient": ("patients", "pnumber"),
    }
    group_cols = ["kind", "normal_form"]
    identifiers = (
        union_all(
            inventory[table].selectExpr(
                f"'{kind}' AS kind", "id", f"{column} AS identifier"
            )
            for kind, (table, column) in sources.items()
        )
        .withColumn("normal_form", normal_form("identifier"))
        .filter("normal_form != ''")
    )
    duplicate_groups = (
        identifiers.groupBy(group_cols)
        .agg(count("*").alias("group_size"), F.min("id").alias("first_id"))
        .filter("group_size > 1")
    )
    return join_group_summary(identifiers, duplicate_groups, group_cols, "inner")


def find_quantity_outliers(specimens: DataFrame, factor: int = 10) -> DataFrame:
    """Return active specimens whose quantity is non-positive or over ``factor`` times off the median.

    Uses the exact lower median for each specimen type, which is robust to unit errors.
    """
    quantities = (
        filters.keep_active(specimens)
        .selectExpr("id AS specimen_id", "specimen_type_id", "quantity")
        .dropna()
    )
    medians = middle_values(
        quantities.filter("quantity > 0"), "quantity", ["specimen_type_id"]
    )
    baselines = medians.selectExpr(
        "specimen_type_id", "lower_middle AS typical_quantity"
    )
    quantity = col("quantity")
    median = col("typical_quantity")
    reason = (
        when(quantity <= 0, "not_positive")
        .when(quantity > median * factor, "too_large")
        .when(quantity * factor < median, "too_small")
    )
    flagged = join_group_summary(
        quantities, baselines, ["specimen_type_id"]
    ).withColumn("problem", reason)
    return flagged.filter("problem IS NOT NULL")
