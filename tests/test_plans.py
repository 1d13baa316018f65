"""Check physical plans for the properties that keep jobs efficient at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import explode, expr, lit, spark_partition_id

from specimenflow.audits import queries as audits
from specimenflow.exports.rows import build_export_rows
from specimenflow.operators.joins import (
    join_group_summary,
    expand_range,
    semi_join,
    semi_join_with_pushdown,
)
from specimenflow.operators.ordering import rank_within
from specimenflow.pulls import queries as pulls
from specimenflow.pulls.matching import RequestPull
from specimenflow.reports import queries as reports
from specimenflow.rules import BOTH_MODES
from tests.compare import count_rows, get_executed_plan


def max_partition_share(df):
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def hot(spark, configure):
    """Return a DataFrame where half the rows share one key, with AQE thresholds lowered to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(0, 80_000, numPartitions=16)
    return df.selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )


@pytest.mark.parametrize(
    "query",
    [
        pulls.specimen_details,
        pulls.unmatched_requests,
        pulls.unmatched_request_reasons,
        pulls.nearest_draw_for_request,
        pulls.request_tolerance_sweep,
        pulls.request_patient_suggestions,
        audits.lookalike_identifiers,
        reports.stock_rollup,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_use_equi_joins_and_no_python_udfs(spark, clinic_folder, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_executed_plan(query(spark, clinic_folder))
    )


def test_export_uses_predicate_pushdown_and_column_pruning(clinic, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(build_export_rows(clinic))
    assert "EqualTo(activity_status_id,1)" in plan and "EqualTo(kind,study)" in plan
    assert "parent_specimen_id" not in plan and "capacity" not in plan


def test_broadcast_joins_are_not_forced(spark, clinic_folder, clinic, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for df in (
        build_export_rows(clinic),
        pulls.unmatched_requests(spark, clinic_folder),
    ):
        assert "Broadcast" not in get_executed_plan(df)


def test_expanded_ranges_are_not_broadcast_based_on_pre_expansion_size(clinic):
    pull = RequestPull.of(clinic, BOTH_MODES)
    for df in (pull.pull_list(), pull.listed_specimens()):
        assert "Broadcast" not in get_executed_plan(df)


def test_expand_range_partition_count_depends_on_length_not_shuffle_config(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "20000"})
    for length, expected_partitions in [(10, 1), (1_000_000, 12)]:
        expanded_df = expand_range(
            spark.range(3), "n", lit(1).cast("bigint"), lit(length)
        )
        assert expanded_df.rdd.getNumPartitions() == expected_partitions


def test_semi_join_pushes_key_ranges_down_to_scan(spark, clinic, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    matched_df = semi_join_with_pushdown(
        clinic["specimens"], "id", spark.range(101, 302, 200)
    )
    assert (
        "And(GreaterThanOrEqual(id,301),LessThanOrEqual(id,301))"
        in get_executed_plan(matched_df)
    )
    assert sorted(count_rows(matched_df.select("id"))) == [(101,), (301,)]


def test_join_operators_split_hot_key_that_skews_a_plain_join(hot):
    counts_df = hot.groupBy("key").count()
    assert max_partition_share(hot.join(counts_df, "key", "left")) > 0.5
    assert max_partition_share(join_group_summary(hot, counts_df, ["key"])) < 0.2
    assert max_partition_share(semi_join(hot, "key", hot.select("key"))) < 0.2


def test_rank_within_splits_skewed_group_across_partitions(hot, configure):
    configure({"spark.sql.shuffle.partitions": "24"})
    assert max_partition_share(rank_within(hot, "n", ["key"], ["payload"])) < 0.25


def test_many_requests_for_one_patient_and_date_avoid_join_explosion(spark, clinic):
    """Joining every request to every matching specimen would produce 10^10 rows."""
    request_ids_df = spark.range(1000, 101_000)
    aliquots_df = clinic["specimens"].filter("id IN (101, 106)").drop("inventory_id")
    copies_df = aliquots_df.withColumn(
        "n", explode(expr("sequence(1, 100000)"))
    ).withColumns(
        {"id": expr("id * 1000000 + n"), "inventory_id": expr("concat(id, '-', n)")}
    )
    skewed_inventory = clinic.replace(
        specimens=clinic["specimens"]
        .filter("id = 100")
        .unionByName(copies_df.drop("n")),
        specimen_positions=copies_df.selectExpr(
            "id AS specimen_id", "2 AS container_id", "'A1' AS position_string"
        ),
        pull_requests=request_ids_df.selectExpr(
            "id AS request_id",
            "'P1' AS study_num",
            "'2020-03-10' AS collection_date",
            "'2' AS count_text",
        ),
    )
    pull = RequestPull.of(skewed_inventory, BOTH_MODES)
    listed_df = pull.listed_specimens().select("mode", "request_count")
    assert count_rows(listed_df) == {
        ("serum", 100_000): 100_000,
        ("plasma", 100_000): 2,
    }
    assert count_rows(pull.type_counts().select("specimen_count")) == {
        (100_000,): 200_000
    }
