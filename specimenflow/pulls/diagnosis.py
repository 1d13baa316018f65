"""Diagnostics for pull requests: why a request is unmatched, and which changes would match it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from specimenflow.functions.parsing import parse_date
from specimenflow.functions.text import trimmed_upper
from specimenflow.functions.times import days_between
from specimenflow.operators.intervals import add_chain_start
from specimenflow.operators.joins import join_group_summary, band_join
from specimenflow.operators.similarity import match_within_one_edit
from specimenflow.operators.tables import union_all
from specimenflow.plans import filters, joins
from specimenflow.pulls.matching import (
    REQUEST_TABLES,
    RequestMatches,
    match_days,
    parse_requests,
    aggregate_stock_by_day,
)
from specimenflow.rules import SERUM, PullMode, RequestRules
from specimenflow.sources.inventory import Inventory

_REQUEST_KEYS = ("mode", "pnumber", "request_date")


def diagnose_unmatched_requests(
    inventory: Inventory, mode: PullMode = SERUM, rules: RequestRules = RequestRules()
) -> DataFrame:
    """Return the first failed eligibility check for each accepted request without a match.

    Each specimen is scored by the number of checks it passes before its first failure. A request's
    reason comes from the highest score within its tolerance window.
    """
    inventory.load(REQUEST_TABLES)
    requests = parse_requests(inventory["pull_requests"], [mode], rules).filter(
        "NOT rejected"
    )
    inventory = filters.filter_inventory_by_patients(inventory, requests)
    checks = {
        f"no_{mode.name}": col("specimen_type").isin(*mode.types),
        "not_active": col("activity_status_id") == rules.active_status,
        "not_stored": isnotnull("container_id"),
        "blocked_label": filters.label_allowed(
            rules.excluded_prefix, rules.allowed_labels
        ),
        "no_centre": col("has_centre"),
    }
    failure_indices = [
        when(~check.eqNullSafe(True), i) for i, check in enumerate(checks.values())
    ]
    scores = (
        _get_study_specimens(inventory, rules.study)
        .groupBy("pnumber", to_date("date_drawn").alias("day"))
        .agg(F.max(coalesce(*failure_indices, lit(len(checks)))).alias("passed"))
    )

    enrolment = (
        joins.select_patients(inventory)
        .join(joins.select_studies(inventory), "study_id", "left")
        .groupBy("pnumber")
        .agg(F.max(col("study").eqNullSafe(rules.study)).alias("in_study"))
    )
    enriched = join_group_summary(requests, enrolment, ["pnumber"])
    reason = (
        when(isnull("in_study"), "unknown_patient")
        .when(~col("in_study"), "other_study")
        .when(isnull("request_date"), "bad_date")
        .when(isnull("passed"), "nothing_drawn")
        .otherwise(get(lit(list(checks)), "passed"))
    )
    return (
        band_join(
            enriched,
            scores,
            ["pnumber"],
            "request_date",
            "day",
            rules.tolerance_days,
            "left",
        )
        .groupBy("request_id", "in_study", "request_date")
        .agg(F.max("passed").alias("passed"))
        .select("request_id", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_nearest_draws(matches: RequestMatches) -> DataFrame:
    """Find the nearest draw date with stock for each unmatched request that has a valid date.

    Request dates and draw dates are unioned into a timeline with one row per patient and date,
    then each date is compared with the previous and next draws. Ties go to the earlier draw.
    """
    requests = matches.accepted.filter("request_date IS NOT NULL")
    daily_stock = aggregate_stock_by_day(matches.stock.filter("day IS NOT NULL"))
    timeline = (
        union_all(
            [
                daily_stock.withColumnRenamed("day", "request_date"),
                requests.select(*_REQUEST_KEYS),
            ]
        )
        .groupBy(*_REQUEST_KEYS)
        .agg(F.max("stocked").alias("stocked"))
    )

    def get_nearest_draw(order: Column) -> Column:
        draw = struct(col("request_date").alias("day"), "stocked")
        window = Window.partitionBy("mode", "pnumber").orderBy(order)
        return last(when(isnotnull("stocked"), draw), ignorenulls=True).over(window)

    later_is_nearer = isnull("earlier") | (
        days_between("request_date", "later.day")
        < days_between("earlier.day", "request_date")
    )
    nearest_draws = timeline.withColumns(
        {
            "earlier": get_nearest_draw(asc("request_date")),
            "later": get_nearest_draw(desc("request_date")),
        }
    ).select(
        *_REQUEST_KEYS,
        when(later_is_nearer, col("later")).otherwise(col("earlier")).alias("best"),
    )
    return (
        join_group_summary(requests, nearest_draws, _REQUEST_KEYS)
        .select(
            "request_id",
            "request_date",
            col("best.day").alias("nearest_date"),
            days_between("request_date", "best.day").alias("days_off"),
            coalesce("best.stocked", lit(0)).alias("specimen_count"),
        )
        .filter(isnull("days_off") | (F.abs("days_off") > matches.rules.tolerance_days))
    )


def sweep_tolerances(
    matches: RequestMatches, max_tolerance_days: int = 30
) -> DataFrame:
    """Count pull rows and matched, unmatched and ambiguous requests at each tolerance.

    A request is ambiguous if its matches span multiple visits. A single join at
    ``max_tolerance_days`` finds the distance at which each count increases, and the increments are
    then summed cumulatively.
    """
    request_counts = matches.accepted.groupBy(*_REQUEST_KEYS).agg(
        count("*").alias("requests")
    )
    daily_stock = aggregate_stock_by_day(
        matches.stock,
        F.min("collection_event_id").alias("least_visit"),
        F.max("collection_event_id").alias("greatest_visit"),
    )
    window = Window.partitionBy(*_REQUEST_KEYS).orderBy("distance", "day")
    has_multiple_visits = F.min("least_visit").over(window) != F.max(
        "greatest_visit"
    ).over(window)
    becomes_ambiguous = col("several") & ~lag("several", 1, False).over(window)
    increments = (
        match_days(request_counts, daily_stock, max_tolerance_days)
        .withColumn("distance", F.abs(days_between("request_date", "day")))
        .withColumn("several", has_multiple_visits)
        .select(
            "distance",
            expr("requests * stocked AS pairs"),
            when(row_number().over(window) == 1, col("requests")).alias("matched"),
            when(becomes_ambiguous, col("requests")).alias("ambiguous"),
        )
        .groupBy("distance")
        .agg(*(F.sum(name).alias(name) for name in ("pairs", "matched", "ambiguous")))
    )
    total_requests = matches.accepted.agg(
        lit(0).alias("distance"), count("*").alias("requests")
    )
    return (
        union_all([increments, total_requests])
        .fillna(0)
        .withColumn(
            "tolerance_days", explode(sequence("distance", lit(max_tolerance_days)))
        )
        .groupBy("tolerance_days")
        .agg(
            F.sum("pairs").alias("pull_rows"),
            F.sum("matched").alias("matched_requests"),
            (F.sum("requests") - F.sum("matched")).alias("unmatched_requests"),
            F.sum("ambiguous").alias("ambiguous_requests"),
        )
    )


def shortfall(matches: RequestMatches) -> DataFrame:
    """Compare the requested and listed specimen counts for each request in a capped mode."""
    status = (
        when(col("available") == 0, "unmatched")
        .when(col("listed") < col("cap"), "short")
        .otherwise("filled")
    )
    fulfilment = matches.availability.select(
        "request_id",
        status.alias("status"),
        col("cap").alias("requested"),
        "available",
        "listed",
        (col("cap") - col("listed")).alias("shortfall"),
    )
    return union_all(
        [
            fulfilment,
            matches.rejected().selectExpr("request_id", "'rejected' AS status"),
        ]
    )


def suggest_patients(
    inventory: Inventory, rules: RequestRules = RequestRules()
) -> DataFrame:
    """Fuzzy-match each unknown patient number to the study's patients within edit distance 1.

    The comparison ignores case and leading or trailing spaces.
    """
    inventory.load(["pull_requests", "patients", "code_lists"])
    unknown = (
        inventory["pull_requests"]
        .groupBy("study_num")
        .agg(count("*").alias("request_count"))
        .join(
            inventory["patients"].selectExpr("pnumber AS study_num"),
            "study_num",
            "left_anti",
        )
        .withColumn("typed", trimmed_upper("study_num"))
        .filter("typed != ''")
    )
    enrolled = (
        filters.keep_study(joins.get_enrolled_patients(inventory), rules.study)
        .select("pnumber", trimmed_upper("pnumber").alias("known"))
        .filter("known != ''")
        .distinct()
    )
    return (
        match_within_one_edit(unknown.select("typed"), enrolled.select("known"))
        .join(unknown, "typed")
        .join(enrolled, "known")
        .select("study_num", "pnumber", "distance", "request_count")
    )


def group_overlapping_requests(
    requests: DataFrame, rules: RequestRules = RequestRules()
) -> DataFrame:
    """Group each patient's requests whose tolerance windows overlap, directly or transitively."""
    keys = ["study_num", "request_date"]
    dated_requests = requests.select(
        "request_id", "study_num", parse_date("collection_date").alias("request_date")
    ).dropna(subset=keys)
    daily_counts = dated_requests.groupBy(*keys).agg(
        F.min("request_id").alias("least"), count("*").alias("n")
    )
    interval_end = date_add("request_date", 2 * rules.tolerance_days)
    group_window = Window.partitionBy("study_num", "first_date")
    groups = add_chain_start(
        daily_counts, "first_date", ["study_num"], "request_date", interval_end
    ).select(
        *keys,
        F.min("least").over(group_window).alias("group_id"),
        F.sum("n").over(group_window).alias("group_size"),
        "first_date",
        F.max("request_date").over(group_window).alias("last_date"),
    )
    return join_group_summary(dated_requests, groups, keys, "inner").drop("study_num")


def _get_study_specimens(inventory: Inventory, study: str) -> DataFrame:
    """Return the study's specimens that have a top specimen, with no other eligibility filters."""
    centres = joins.select_centres(inventory).withColumn("has_centre", lit(True))
    return (
        joins.select_specimens(inventory["specimens"])
        .transform(joins.join_own_visit, inventory)
        .transform(filters.keep_study, study)
        .transform(joins.join_top_specimen, inventory)
        .transform(filters.keep_with_top)
        .transform(joins.join_storage_position, inventory)
        .join(joins.select_specimen_types(inventory), "specimen_type_id", "left")
        .join(centres, "center_id", "left")
    )
