"""Query plan scalability checks: scan counts, column pruning, join strategies and data skew."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from wagelens.cli import query_catalog
from wagelens.operators import running
from wagelens.operators.cases import refiled_cases, status_history
from wagelens.operators.contacts import contact_directory
from wagelens.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_by_row_count,
    join_lookup,
)
from wagelens.operators.quantiles import place_values
from wagelens.operators.ranking import most_frequent_first, rank_rows

QUERIES = query_catalog()

# For queries that run as a single plan: (number of filings table scans, maximum columns read per scan).
EXPECTED_SCANS = {
    "active_positions_by_month": (1, 6),
    "approval_rates": (1, 8),
    "approx_frequent_employers": (1, 6),
    "approx_wage_deciles": (1, 5),
    "best_worst_paid_occupations": (1, 3),
    "case_status_history": (1, 3),
    "cohort_totals": (1, 7),
    "contact_list_funnel": (1, 6),
    "decision_times": (1, 4),
    "employer_concentration": (1, 6),
    "employer_contact_directory": (1, 7),
    "employer_monthly_trend": (1, 6),
    "employer_track_record": (2, 10),
    "flagged_employer_summary": (1, 5),
    "keyword_suggestions": (1, 2),
    "monthly_cases": (1, 8),
    "petition_flag_shares": (1, 10),
    "refiled_cases": (2, 6),
    "role_wage_box_stats": (1, 5),
    "role_wage_deciles": (1, 5),
    "state_flows": (1, 7),
    "top_employers": (1, 6),
    "top_occupations": (1, 3),
    "top_states": (1, 7),
    "wage_benchmarks": (1, 4),
    "wage_deciles": (1, 2),
    "wage_histogram": (1, 5),
    "wage_percentile_ranks": (2, 4),
    "year_over_year_employers": (1, 3),
}

# Simulate a cluster workload: many shuffle partitions, no AQE coalescing and no automatic broadcast joins.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def steps(plan):
    """Yield every node of an executed plan, without descending into reused exchanges."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from steps(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from steps(plan.plan())
    for index in range(plan.children().size()):
        yield from steps(plan.children().apply(index))


def get_executed_plan_nodes(df):
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return [(node.nodeName(), node) for node in steps(plan)]


def get_main_scan_stats(plan_nodes):
    """Return the number of filings table scans and the maximum number of columns read per scan."""
    scans = [
        node for node_name, node in plan_nodes if node_name.startswith("Scan parquet")
    ]
    filings_scans = [
        scan
        for scan in scans
        if scan.relation().inputFiles()[0].endswith("/filings.parquet")
    ]
    return len(filings_scans), max(
        scan.requiredSchema().size() for scan in filings_scans
    )


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_query_has_expected_scans_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, name
):
    plan_nodes = get_executed_plan_nodes(QUERIES[name](spark, sample_dir))
    assert get_main_scan_stats(plan_nodes) == EXPECTED_SCANS[name]
    assert not [
        node_name
        for node_name, _ in plan_nodes
        if re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", node_name)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "case_status_history",
        "employer_groups",
        "employer_track_record",
        "refiled_cases",
        "wage_percentile_ranks",
    ],
)
def test_tables_that_scale_with_filings_are_not_broadcast_even_when_small(
    spark, sample_dir, name
):
    assert "BroadcastExchange" not in dict(
        get_executed_plan_nodes(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    ("extra_rows", "join"), [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcast_by_row_count_respects_row_limit(spark, extra_rows, join):
    lookup_df = broadcast_by_row_count(spark.range(MAX_BROADCAST_ROWS + extra_rows))
    assert join in dict(
        get_executed_plan_nodes(join_lookup(spark.range(10), lookup_df, ["id"]))
    )


def test_lookup_join_splits_skewed_partition(spark, spark_options):
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, NULL, id % 1000)")
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with spark_options(LARGE_SCALE_CONF | skew_conf):
        plan_nodes = get_executed_plan_nodes(
            join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )
    assert any(
        node.hasSkewedPartition()
        for node_name, node in plan_nodes
        if node_name == "AQEShuffleRead"
    )


@pytest.mark.parametrize(
    "operator", [place_values, status_history, refiled_cases, contact_directory]
)
def test_single_hot_key_does_not_skew_shuffle_partitions(
    spark, spark_options, operator
):
    # The employer and contact are synthetic.
    timestamp_expr = "timestampadd(MINUTE, id * 7, TIMESTAMP_NTZ '2024-10-01')"
    hot_key_df = spark.range(60_000, numPartitions=8).selectExpr(
        "'Alder Labs' AS employer_name",
        "'hr@alder.example' AS employer_poc_email",
        *(
            f"'Jo' AS employer_poc_{suffix}"
            for suffix in ("last_name", "first_name", "job_title")
        ),
        "'Data Analyst' AS job_title",
        "'NY' AS worksite_state",
        (
            "'C-1' AS case_number"
            if operator is status_history
            else "md5(string(id)) AS case_number"
        ),
        "if(id % 2 = 0, 'Certified', 'Withdrawn') AS case_status",
        f"{timestamp_expr} AS received_date",
        f"{timestamp_expr} AS decision_date",
        "50000D + id AS value",
        "1L AS weight",
    )
    extra_args = {place_values: [["employer_name"]]}
    with spark_options(LARGE_SCALE_CONF):
        plan_nodes = get_executed_plan_nodes(
            operator(hot_key_df, *extra_args.get(operator, []))
        )
    for shuffle in (
        node for node_name, node in plan_nodes if node_name == "ShuffleQueryStage"
    ):
        partition_sizes = list(shuffle.mapStats().get().bytesByPartitionId())
        row_count = int(str(shuffle.getRuntimeStatistics().rowCount().get()))
        assert row_count * max(partition_sizes) / sum(partition_sizes) < 6_000


def test_ranking_spreads_tied_labels_with_common_prefix_across_partitions(
    spark, spark_options
):
    counts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "format_string('THE FIRM %05d', id) AS label", "1 AS n"
    )
    with spark_options(LARGE_SCALE_CONF):
        ranked_df = rank_rows(counts_df, most_frequent_first("n", "label")).withColumn(
            "task", F.spark_partition_id()
        )
        ranked_df = ranked_df.toPandas().sort_values("label")
    assert list(ranked_df["rank"]) == list(range(1, 60_001))
    assert ranked_df.groupby("task").size().max() < 12_000


@pytest.mark.parametrize(
    ("name", "columns"), [("category_shares", 11), ("compare_cohorts", 8)]
)
def test_full_ranking_scans_filings_once_before_sorting(
    spark, sample_dir, name, columns
):
    with patch.object(
        running, "materialize", wraps=running.materialize
    ) as materialize_spy:
        result_df = QUERIES[name](spark, sample_dir)
    assert not [
        file for file in result_df.inputFiles() if file.endswith("/filings.parquet")
    ]
    assert [
        get_main_scan_stats(get_executed_plan_nodes(call.args[0]))
        for call in materialize_spy.call_args_list
    ] == [(1, columns)]
