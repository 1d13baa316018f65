"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from specimenflow.exports.rows import build_export_rows
from specimenflow.functions.times import hours_between
from specimenflow.operators.ordering import number_rows
from specimenflow.plans import filters, joins
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, Release

PATIENT_SKETCHES = "patient_sketches"

# 2**14 entries give both HyperLogLog and theta sketches a standard error of about 0.8%.
_SKETCH_SIZE_LOG2 = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def run_patient_sketches(inventory: Inventory, destination: Destination) -> Release:
    """Publish a HyperLogLog sketch of the export's patients for each study and specimen type."""
    draft = destination.begin(inputs=inventory.paths.values())
    # Hash first because the sketch ignores empty strings.
    patient_sketch = hll_sketch_agg(xxhash64("pnumber"), _SKETCH_SIZE_LOG2)
    sketches = (
        build_export_rows(inventory)
        .groupBy("study", "specimen_type")
        .agg(count("*").alias("specimen_count"), patient_sketch.alias("patients"))
    )
    draft.write(PATIENT_SKETCHES, sketches)
    return draft.publish()


def estimate_patient_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients from sketches by study and type, by study, by type and overall."""
    scopes = lit(["study_type", "study", "type", "all"])
    return (
        sketches.cube("study", "specimen_type")
        .agg(
            scopes[grouping_id().cast("int")].alias("scope"),
            F.sum("specimen_count").alias("specimen_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
        .select("scope", "study", "specimen_type", "specimen_count", "approx_patients")
    )


def estimate_type_overlap(inventory: Inventory) -> DataFrame:
    """Estimate patient intersection and union sizes for each pair of specimen types in stock.

    Builds one theta sketch of patients per type and self-joins the sketches, whose number is
    bounded by the code list. This avoids a patient-level self-join.
    """
    inventory.load(["specimens", "collection_events", "patients", "code_lists"])
    sketches = number_rows(
        filters.keep_active(inventory["specimens"])
        .join(joins.select_specimen_types(inventory), "specimen_type_id")
        .join(joins.get_visits_with_patient(inventory), "collection_event_id")
        .groupBy("specimen_type_id")
        .agg(theta_sketch_agg("patient_id", _SKETCH_SIZE_LOG2).alias("patients")),
        "place",
        ["specimen_type_id"],
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", _SKETCH_SIZE_LOG2))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        sketches.filter("place > 1")
        .withColumn("place", explode(expr("sequence(1L, place - 1)")))
        .toDF("place", "type_b_id", "b")
        .join(sketches.toDF("place", "type_a_id", "a"), "place")
        .select(
            "type_a_id",
            "type_b_id",
            least(intersection_size, union_size).alias("approx_both"),
            union_size.alias("approx_either"),
        )
    )


def estimate_delay_quantiles(inventory: Inventory) -> DataFrame:
    """Estimate p50, p90 and p99 draw-to-aliquot delay in hours, per centre and specimen type."""
    quantiles = percentile_approx(
        "delay", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        joins.select_specimens(inventory["specimens"])
        .filter("top_specimen_id != specimen_id")
        .transform(joins.join_top_specimen, inventory)
        .filter("created_at >= date_drawn")
        .withColumn("delay", hours_between(col("date_drawn"), col("created_at")))
        .groupBy("center_id", "specimen_type_id")
        .agg(
            count("*").alias("aliquot_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
