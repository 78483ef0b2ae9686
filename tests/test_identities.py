"""Tests for typo matching, connected components and entity resolution against brute force. All people are fictitious."""

import random
from datetime import datetime
from itertools import combinations, product

import pytest

from tests.builders import column, filings, create_df
from tests.support import assert_matches_sql, assert_rows_equal, run_sql
from wagelens.operators import components
from wagelens.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from wagelens.operators.contacts import build_outreach_shortlist
from wagelens.operators.identities import resolve_employers, with_canonical_names
from wagelens.operators.spellings import find_one_edit_pairs
from wagelens.queries import employers, outreach, sql, volumes


def is_one_edit_apart(a, b):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a != b and (
        a[1:] == b[1:] or a[1:] == b or a == b[1:] or a[1::-1] + a[2:] == b
    )


def test_one_edit_pairs_match_brute_force(spark):
    short_names = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("a é\N{GRINNING FACE}", repeat=length)
    ]
    long_names = ["xy" * 600 + suffix for suffix in ("", "ab", "ba", "b", "cc")]
    names = short_names + long_names + ["\0", "\0a", "a\0"]
    expected = [
        pair for pair in combinations(sorted(names), 2) if is_one_edit_apart(*pair)
    ]
    assert_rows_equal(find_one_edit_pairs(column(spark, names), "x"), expected)


def reference_component_roots(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]


@pytest.mark.parametrize("links_per_task", [1, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, spark_options, monkeypatch, links_per_task
):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 500),
    ]
    edges += [
        (rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)
    ] * 2
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    with spark_options(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_task}
    ):
        assert_rows_equal(
            connected_components(create_df(spark, edges, "node long, other long")),
            reference_component_roots(edges),
        )


def test_shared_value_creates_one_edge_per_node_not_per_pair(spark):
    nodes_df = create_df(
        spark,
        [(node_id, "agent") for node_id in range(100)] + [(7, None), (200, None)],
        "id long, mail string",
    )
    assert_rows_equal(
        build_edges_by_shared_value(nodes_df, "id", ["mail"]),
        [(node_id, 0) for node_id in range(1, 100)],
    )


def test_employer_match_requires_similar_name_and_shared_attributes(spark):
    def make_filing(name, address, email, last_name="Ames"):
        return {
            "employer_name": name,
            "employer_address1": address,
            "employer_poc_email": email,
            "employer_poc_first_name": "Jo",
            "employer_poc_last_name": last_name,
        }

    rows = [
        *[make_filing("Alder Labs Inc.", "1 Elm St", "hr@alder.example")] * 3,
        make_filing(" ALDER LABS INC.", None, None, None),
        make_filing("Alder  Labs, L.L.C.", "1 ELM ST.", "none", "Bell"),
        make_filing("Alder Labs", "9 New Road", "hr@alder.example", "Bell"),
        make_filing("Adler Labs Inc.", "1 Elm St", None, None),
        make_filing("Alder Labs Icn.", None, "hr@alder.example"),
        make_filing("Alder Labs LLP", "7 Far Way", "hr@namesake.example", "Cole"),
        make_filing("Elder Labs Inc.", "5 Oak Ave", "hr@alder.example", "Dunn"),
        make_filing("Birch Works", "1 Elm St", "hr@alder.example"),
        make_filing("???", None, None, None),
        make_filing(" ", "1 Elm St", None),
    ]
    resolved_df = resolve_employers(filings(spark, *rows))
    matched_names = [
        "Alder Labs Inc.",
        "ALDER LABS INC.",
        "Alder  Labs, L.L.C.",
        "Alder Labs",
        "Adler Labs Inc.",
        "Alder Labs Icn.",
    ]
    unmatched_names = ["Alder Labs LLP", "Elder Labs Inc.", "Birch Works", "???"]
    assert_rows_equal(
        resolved_df.select("spelling", "canonical_name", "spellings", "employer_rows"),
        [(name, "Alder Labs Inc.", 6, 8) for name in matched_names]
        + [(name, name, 1, 1) for name in unmatched_names],
    )
    assert resolved_df.select("employer_id").distinct().count() == 5


def test_each_edge_case_spelling_resolves_to_exactly_one_employer(spark, awkward_dir):
    resolved_pdf = employers.resolve_employers(spark, awkward_dir).toPandas()
    assert resolved_pdf["spelling"].is_unique and not resolved_pdf.isna().any(axis=None)
    assert resolved_pdf["canonical_name"].isin(resolved_pdf["spelling"]).all()
    assert (
        resolved_pdf.groupby("employer_id")["spelling_rows"]
        .transform("sum")
        .equals(resolved_pdf["employer_rows"])
    )


def test_resolution_pairwise_precision_and_recall_on_sample_data(spark, sample_dir):
    """Use addresses as ground truth, since each sample employer has one address and rarely shares it."""
    addresses_sql = f"""
        SELECT {sql.label("employer_name")} AS spelling, mode({sql.code("employer_address1")}) AS address
        FROM ({sql.EVERY_RELEASE}) GROUP BY spelling"""
    resolved_pdf = employers.resolve_employers(spark, sample_dir).toPandas()
    labeled_pdf = resolved_pdf.merge(
        run_sql(addresses_sql, sample_dir).to_pandas()
    ).dropna()

    def count_pairs(*keys):
        sizes = labeled_pdf.groupby(list(keys)).size()
        return (sizes * (sizes - 1)).sum()

    assert count_pairs("employer_id", "address") >= 0.99 * count_pairs("employer_id")
    assert count_pairs("employer_id", "address") >= 0.98 * count_pairs("address") > 0


def test_with_canonical_names_leaves_unmatched_names_unchanged(spark):
    identities_df = create_df(
        spark, [("Adler", "Alder")], "spelling string, canonical_name string"
    )
    names_df = column(spark, [" Adler", "Birch ", None], "employer_name string")
    assert_rows_equal(
        with_canonical_names(names_df, identities_df),
        [("Alder",), ("Birch ",), (None,)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_rankings_aggregate_by_canonical_name(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    employers.resolve_employers(spark, data_dir).write.parquet(f"{tmp_path}/identities")
    canonical_sql = f"""
        SELECT * REPLACE (canonical_name AS employer_name) FROM ({sql.BOTH_RELEASES})
        JOIN read_parquet('{tmp_path}/identities/*.parquet') ON spelling = {sql.label("employer_name")}"""
    ranking_sql = volumes.TOP_EMPLOYERS_SQL.replace(sql.BOTH_RELEASES, canonical_sql)
    assert_matches_sql(
        employers.top_resolved_employers(spark, data_dir), ranking_sql, data_dir
    )
    shortlist_df = outreach.resolved_outreach_shortlist(spark, data_dir).select(
        "employer", "case_count"
    )
    case_counts_sql = f"""
        SELECT employer_name AS employer, count(DISTINCT case_number) AS case_count
        FROM ({canonical_sql}) WHERE {sql.IS_DATA_JOB} AND {sql.IS_TRANSFER} AND {sql.IS_TARGET_STATE} GROUP BY employer"""
    assert_matches_sql(shortlist_df, case_counts_sql, data_dir)


def test_shortlist_counts_all_cases_and_keeps_employers_without_email(spark):
    march = datetime(2025, 3, 1)
    matches_df = filings(
        spark,
        {"employer_poc_email": "old@alder.example"},
        {
            "case_number": "C-2",
            "employer_poc_email": " HR@alder.example",
            "received_date": datetime(2025, 2, 1),
        },
        {"case_number": "C-3", "employer_poc_email": "none", "received_date": march},
        {"employer_name": "Birch", "employer_poc_address1": "1 Old Road"},
        {
            "employer_name": "Birch",
            "employer_poc_address1": "2 New Road",
            "received_date": march,
        },
    )
    assert_rows_equal(
        build_outreach_shortlist(matches_df).select(
            "employer", "case_count", "email", "employer_poc_address1"
        ),
        [("Alder Labs", 3, "hr@alder.example", None), ("Birch", 1, None, "2 New Road")],
    )


def test_employer_ids_are_stable_across_releases(spark):
    def make_release(year, *names):
        common_fields = {
            "employer_address1": "1 Elm St",
            "decision_date": datetime(year, 1, 1),
        }
        return filings(
            spark, *(common_fields | {"employer_name": name} for name in names)
        )

    def collect_ids(identities_df):
        return dict(identities_df.select("spelling", "employer_id").collect())

    first_df = make_release(2024, "Alder Labs", "Birch Works")
    known_df = resolve_employers(first_df)
    alder_id = collect_ids(known_df)["Alder Labs"]
    # The ID must not change even though the new spelling is more frequent and sorts first.
    assert collect_ids(
        resolve_employers(first_df.union(make_release(2025, *["Adler Labs"] * 3)))
    ) == collect_ids(known_df) | {"Adler Labs": alder_id}
    # Passing the known identities keeps IDs stable even for older filings and without the first release.
    older_df = make_release(2020, "Adler Labs", "Alder Labs")
    assert collect_ids(resolve_employers(older_df, known_df)) == collect_ids(
        known_df
    ) | {"Adler Labs": alder_id}


def test_one_edit_pairs_require_same_blocking_key(spark):
    rows = [("alder", 1), ("adler", 1), ("alder", 2), ("elder", 2), ("older", 3)]
    names_df = create_df(spark, rows, "name string, clue int")
    assert_rows_equal(
        find_one_edit_pairs(names_df, "name", ["clue"]),
        [("adler", "alder", 1), ("alder", "elder", 2)],
    )
