"""Record linkage for duplicate patients. A pull for one patient number misses stock under the other.

Each patient has a set of match features (``clues``), such as their patient number and visit dates.
Pairs are scored on their shared features, Fellegi-Sunter style, and a feature's weight decreases
with the number of patients who have it. No feature is discarded and scores are not capped.

Candidate pairs are generated by prefix filtering. Each patient's most frequent features are skipped
for as long as their cumulative weight is too low to report a pair. Any reportable pair must share one
of the remaining features, so no match is lost, and a feature shared by thousands of patients generates
no candidates. Skipped features still contribute to the scores of the candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    desc,
    expr,
    floor,
    least,
    lit,
    regexp_extract,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from specimenflow.concurrency import map_concurrently
from specimenflow.exports.visit_attributes import get_latest_answers
from specimenflow.functions.parsing import parse_weight
from specimenflow.functions.text import normal_form, trimmed_upper
from specimenflow.operators.graphs import connected_components
from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.ordering import sum_before
from specimenflow.operators.similarity import match_within_one_edit
from specimenflow.operators.tables import union_all
from specimenflow.plans import joins
from specimenflow.reports.visits import get_first_draws
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.scratch import materialize

CLUES = (
    "same_number",
    "similar_number",
    "shared_lineage",
    "shared_day",
    "day_and_lot",
    "day_and_weight",
)

_PAIR = ["patient_id", "other_id"]
# Use decimals so that sums do not depend on row order.
_POINTS = "decimal(18,8)"


@dataclass(frozen=True)
class LinkageWeights:
    """Match weights for features shared by exactly two patients, and score thresholds for reporting.

    The weight of a feature shared by ``n`` patients is scaled by ``2 / n``.
    """

    same_number: float = 12  # equal ignoring case, spaces and hyphens
    similar_number: float = 2.5  # differ by one edit or one adjacent transposition
    shared_lineage: float = (
        2.5  # a specimen recorded under one patient but drawn from the other
    )
    shared_day: float = (
        2.5  # down-weighted for patients with visits on a large share of all dates
    )
    day_and_lot: float = 3
    day_and_weight: float = 3  # in whole kilograms
    agreement: float = (
        1  # added for a matching study, usual centre or weight; subtracted for a mismatch
    )
    close_weight_kg: int = 3
    distant_weight_kg: int = 25
    worth_checking: float = 6
    same_person: float = 10

    def __post_init__(self) -> None:
        if self.needed_from_clues <= 0:
            raise ValueError("agreement alone must not be enough to report a pair")

    @property
    def needed_from_clues(self) -> float:
        return self.worth_checking - 3 * self.agreement


def find_patient_matches(
    inventory: Inventory,
    weights: LinkageWeights = LinkageWeights(),
    with_registers: bool = False,
) -> DataFrame:
    """Return one row per likely duplicate pair, with per-feature scores, ``score`` and ``verdict``.

    The verdict is ``same_person`` or ``possible``. Registrations in the same connected component of
    ``same_person`` pairs share a ``person_id``, the lowest id in the component. ``with_registers``
    also includes patients from the centres' own registers.
    """
    inventory.load(["patients", "collection_events", "specimens", "event_attrs"])
    records = [
        _get_inventory_records(inventory),
        *([_get_site_records(inventory)] if with_registers else []),
    ]
    patients, visits, lineages = map(union_all, zip(*records))
    patients = patients.withColumn("form", normal_form("pnumber"))
    visits = materialize(visits)
    feature_dfs = [
        _find_exact_matches(patients, visits),
        _find_similar_patient_numbers(patients),
        _find_shared_lineages(inventory, lineages),
    ]
    base_weights = create_map(
        *(lit(x) for kind in CLUES for x in (kind, getattr(weights, kind)))
    )
    features = union_all(
        map_concurrently(inventory.spark, materialize, feature_dfs)
    ).withColumn(
        "worth",
        (base_weights[col("kind")] * expr("strength * 2 / holders")).cast(_POINTS),
    )
    pairs = _shared_points(
        _generate_candidate_pairs(features, weights.needed_from_clues), features
    )
    scored_pairs = _score_pairs(
        pairs, _build_patient_profiles(patients, visits), weights
    )
    matches = materialize(scored_pairs.filter(col("score") >= weights.worth_checking))

    is_same_person = col("score") >= weights.same_person
    components = connected_components(matches.filter(is_same_person).select(_PAIR))
    return matches.join(
        components.toDF("patient_id", "person"), "patient_id", "left"
    ).select(
        *matches.columns,
        when(is_same_person, "same_person").otherwise("possible").alias("verdict"),
        when(is_same_person, col("person")).alias("person_id"),
    )


def _get_inventory_records(
    inventory: Inventory,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the inventory's patients, their visits and the lineages of their specimens."""
    patient_visits = joins.get_visits_with_patient(inventory)
    visits = (
        patient_visits.join(
            get_first_draws(inventory["specimens"]), "collection_event_id", "left"
        )
        .join(
            get_latest_answers(inventory["event_attrs"]), "collection_event_id", "left"
        )
        .selectExpr(
            "patient_id",
            "to_date(drawn_at) AS day",
            "center_id",
            "kit_lot",
            "weight_kg",
        )
    )
    specimens = inventory["specimens"].join(patient_visits, "collection_event_id")
    return (
        joins.select_patients(inventory),
        visits,
        specimens.select("patient_id", "top_specimen_id"),
    )


def _get_site_records(inventory: Inventory) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the patients found only in a centre's register, their visits and their specimen lineages."""
    site_patients = inventory["site_patients"].join(
        inventory["patients"], "id", "left_anti"
    )
    site_patients = site_patients.selectExpr(
        "id AS patient_id", "pnumber", "study_id", "center_id"
    )
    site_visits = inventory["site_visits"].withColumnRenamed(
        "site_patient_id", "patient_id"
    )
    site_visits = site_visits.join(site_patients, "patient_id")
    weight_kg = parse_weight(regexp_extract("weight_kg", "[0-9]+", 0)).alias(
        "weight_kg"
    )
    visits = site_visits.select(
        "patient_id", expr("drawn_on AS day"), "center_id", "kit_lot", weight_kg
    )
    specimens = site_visits.join(inventory["specimens"], "inventory_id")
    return (
        site_patients.drop("center_id"),
        visits,
        specimens.select("patient_id", "top_specimen_id"),
    )


def _clues(
    df: DataFrame, kind: str, match_cols: list[str], strength: str = "1"
) -> DataFrame:
    """Build match features. Rows with equal values in ``match_cols`` get the same ``clue`` hash."""
    return df.dropna(subset=match_cols).select(
        "patient_id",
        lit(kind).alias("kind"),
        xxhash64(lit(kind), *match_cols).alias("clue"),
        expr(strength).cast("double").alias("strength"),
        *(["holders"] if "holders" in df.columns else []),
    )


def _find_exact_matches(patients: DataFrame, visits: DataFrame) -> DataFrame:
    visit_days = visits.select("patient_id", "day").dropna().distinct()
    total_days = max(visit_days.select("day").distinct().count(), 1)
    # Each window partition is bounded by the number of calendar days.
    visit_days = visit_days.withColumn(
        "days", count("*").over(Window.partitionBy("patient_id"))
    )
    visit_attrs = visits.withColumns(
        {"lot": trimmed_upper("kit_lot"), "kilos": floor("weight_kg")}
    )
    features = union_all(
        [
            _clues(patients.filter("form != ''"), "same_number", ["form"]),
            _clues(visit_attrs, "day_and_lot", ["day", "lot"]),
            _clues(visit_attrs, "day_and_weight", ["day", "kilos"]),
            _clues(
                visit_days,
                "shared_day",
                ["day"],
                strength=f"1 - (days - 1) / {total_days}",
            ),
        ]
    ).distinct()
    shared_counts = (
        features.groupBy("clue").agg(count("*").alias("holders")).filter("holders > 1")
    )
    return join_group_summary(features, shared_counts, ["clue"], "inner")


def _find_similar_patient_numbers(patients: DataFrame) -> DataFrame:
    """Build one feature per pair of similar patient numbers. Sequential numbers have many near matches."""
    forms = patients.filter("form != ''").groupBy("form").agg(count("*").alias("users"))
    others = forms.toDF("other_form", "users")
    typos = match_within_one_edit(
        forms.select("form"), others.select("other_form")
    ).filter("distance = 1")
    transpose_expr = (
        "overlay(form PLACING reverse(substr(form, place, 2)) FROM place) AS other_form"
    )
    transpositions = forms.selectExpr(
        "form", "explode(sequence(1, length(form))) AS place"
    )
    transpositions = transpositions.selectExpr("form", transpose_expr).filter(
        "form != other_form"
    )
    pairs = (
        typos.drop("distance")
        .union(transpositions)
        .hint("merge")
        .join(others, "other_form")
    )
    pairs = _with_match_frequency(pairs.select("form", "other_form", "users"))
    matches = join_group_summary(
        patients.selectExpr("patient_id", "form AS one"), pairs, ["one"], "inner"
    )
    return _clues(matches, "similar_number", ["low", "high"])


def _find_shared_lineages(inventory: Inventory, lineages: DataFrame) -> DataFrame:
    """Build one feature per patient pair sharing a lineage. A catch-all account matches many patients."""
    donors = joins.get_visits_with_patient(inventory).select(
        "collection_event_id", "patient_id"
    )
    symmetric_pairs = (
        lineages.distinct()
        .join(joins.select_top_specimens(inventory["specimens"]), "top_specimen_id")
        .join(donors.toDF("top_event_id", "donor"), "top_event_id")
        .filter("patient_id != donor")
        .selectExpr(
            "*", "stack(2, patient_id, donor, donor, patient_id) AS (one, other)"
        )
        .groupBy("one", "other", lit(1).alias("users"))
        .agg(count_distinct("top_specimen_id").alias("lineages"))
    )
    pairs = _with_match_frequency(symmetric_pairs).withColumnRenamed(
        "one", "patient_id"
    )
    return _clues(pairs, "shared_lineage", ["low", "high"], strength="lineages")


def _with_match_frequency(pairs: DataFrame) -> DataFrame:
    """Add each pair's frequency as ``holders``: one plus the larger matched-patient count of its sides.

    ``pairs`` must list each pair in both directions. Its first three columns are the two sides and
    the number of patients the second side represents.
    """
    pairs = materialize(pairs.toDF("one", "other", "users", *pairs.columns[3:]))
    match_counts = pairs.groupBy("one").agg(F.sum("users"))
    for side in ("one", "other"):
        pairs = join_group_summary(
            pairs, match_counts.toDF(side, f"{side}_partners"), [side], "inner"
        )
    return pairs.selectExpr(
        "*",
        "least(one, other) AS low",
        "greatest(one, other) AS high",
        "1 + greatest(one_partners, other_partners) AS holders",
    )


def _generate_candidate_pairs(clues: DataFrame, min_score: float) -> DataFrame:
    """Return all pairs whose shared features can reach ``min_score``, with few false positives."""
    frequency_order = [desc("holders"), "clue"]
    ranked = sum_before(
        clues, "commoner", col("worth"), ["patient_id"], frequency_order
    )
    prefix_features = ranked.filter(expr("commoner + worth") >= min_score).select(
        "clue", "patient_id"
    )
    candidates = prefix_features.join(prefix_features.toDF("clue", "other_id"), "clue")
    return candidates.filter("patient_id < other_id").select(_PAIR).distinct()


def _shared_points(pairs: DataFrame, clues: DataFrame) -> DataFrame:
    """Score each pair's shared features by kind, joining from the patient with fewer features."""
    feature_counts = clues.groupBy("patient_id").count()
    for key in _PAIR:
        pairs = join_group_summary(
            pairs, feature_counts.toDF(key, f"{key}_clues"), [key], "inner"
        )
    first_has_fewer = "patient_id_clues <= other_id_clues"
    # Relatives visit on the same days, so combine days by root sum of squares for diminishing returns.
    weight = least("worth", "theirs")
    contribution = when(
        col("kind") == "shared_day", (weight * weight).cast(_POINTS)
    ).otherwise(weight)
    return (
        pairs.withColumn("few", expr(f"IF({first_has_fewer}, patient_id, other_id)"))
        .withColumn("many", expr(f"IF({first_has_fewer}, other_id, patient_id)"))
        .join(clues.selectExpr("patient_id AS few", "clue", "kind", "worth"), "few")
        .join(
            clues.selectExpr("patient_id AS many", "clue", "worth AS theirs"),
            ["many", "clue"],
        )
        .groupBy(_PAIR)
        .pivot("kind", list(CLUES))
        .agg(F.sum(contribution).cast("double"))
        .fillna(0.0, list(CLUES))
        .withColumn("shared_day", sqrt("shared_day"))
    )


def _build_patient_profiles(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each patient's id and a struct of their attributes, most frequent centre and mean weight."""
    visit_stats = (
        visits.groupBy("patient_id", "center_id")
        .agg(
            count("center_id").alias("visits"),
            F.sum("weight_kg").alias("kilos"),
            count("weight_kg").alias("weighings"),
        )
        .groupBy("patient_id")
        .agg(
            F.max(struct("visits", "center_id"))["center_id"].alias("center_id"),
            try_divide(F.sum("kilos"), F.sum("weighings")).alias("weight_kg"),
        )
    )
    return patients.join(visit_stats, "patient_id", "left").select(
        "patient_id", struct("*")
    )


def _score_pairs(
    pairs: DataFrame, profiles: DataFrame, weights: LinkageWeights
) -> DataFrame:
    def score_agreement(agrees: Column, disagrees: Column) -> Column:
        return (
            when(agrees, weights.agreement)
            .when(disagrees, -weights.agreement)
            .otherwise(0)
        )

    for key, side in zip(_PAIR, "ab"):
        pairs = join_group_summary(pairs, profiles.toDF(key, side), [key], "inner")
    # Identical patient numbers share all their near matches, so those add no evidence.
    pairs = pairs.withColumn(
        "similar_number", expr("IF(a.form = b.form, 0D, similar_number)")
    )
    # Avoid double counting body weight when it already matched on a shared day.
    weight_gap = when(col("day_and_weight") == 0, col("weight_gap_kg"))
    score = (
        sum(map(col, CLUES))
        + score_agreement(col("same_study"), ~col("same_study"))
        + score_agreement(col("same_centre"), ~col("same_centre"))
        + score_agreement(
            weight_gap <= weights.close_weight_kg,
            weight_gap > weights.distant_weight_kg,
        )
    )
    return pairs.selectExpr(
        "patient_id",
        "a.pnumber",
        "other_id",
        "b.pnumber AS other_pnumber",
        *CLUES,
        "a.study_id = b.study_id AS same_study",
        "a.center_id = b.center_id AS same_centre",
        "double(abs(a.weight_kg - b.weight_kg)) AS weight_gap_kg",
    ).withColumn("score", score)
