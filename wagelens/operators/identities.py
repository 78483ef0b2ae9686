"""Entity resolution for employer names: by edit distance, by shared email address, and by combined match rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.text import email_address, label
from wagelens.operators.columns import as_timestamp, union_all
from wagelens.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from wagelens.operators.joins import (
    broadcast_by_row_count,
    select_non_null_keys,
    join_lookup,
    hint_shuffle_join,
)
from wagelens.operators.spellings import find_one_edit_pairs
from wagelens.sources.scratch import materialize

# Legal entity suffixes, matched after dots are removed.
LEGAL_FORMS = (
    "CO",
    "COMPANY",
    "CORP",
    "CORPORATION",
    "INC",
    "INCORPORATED",
    "LIMITED",
    "LLC",
    "LLP",
    "LP",
    "LTD",
    "PC",
)

# A match needs both a similar name and a shared attribute: unrelated companies can have the same name, sister
# companies share offices, and an agent's clients share its email address. Equal normalized names need any shared
# attribute. Names one edit apart need one of these: the address, or the contact (email and person together).
STRONG_EVIDENCE = ("address", "contact")

# The columns that identify a match attribute: its type and its value.
_MATCH_KEY_COLUMNS = ("kind", "value")


def find_name_variants(df: DataFrame) -> DataFrame:
    """Return pairs of upper-cased employer names that are one edit apart, with the row count of each."""
    name_counts_df = materialize(
        select_non_null_keys(df, name=label("employer_name", "upper"))
        .groupBy("name")
        .count(),
        "names",
    )
    return (
        find_one_edit_pairs(name_counts_df, "name")
        .join(hint_shuffle_join(name_counts_df.toDF("name_a", "rows_a")), "name_a")
        .join(hint_shuffle_join(name_counts_df.toDF("name_b", "rows_b")), "name_b")
        .select("name_a", "name_b", "rows_a", "rows_b")
    )


def _with_group_name(
    nodes_df: DataFrame, node_column: str, edges_df: DataFrame
) -> DataFrame:
    """Add ``group_name``, the smallest node in each node's connected component."""
    components_df = hint_shuffle_join(
        connected_components(edges_df).withColumnRenamed("node", node_column)
    )
    return (
        nodes_df.join(components_df, node_column, "left")
        .withColumn("group_name", F.coalesce("root", node_column))
        .drop("root")
    )


def group_by_shared_email(df: DataFrame) -> DataFrame:
    """Group upper-cased employer names that are transitively connected by shared email addresses."""
    email = email_address("employer_poc_email").alias("email")
    filings_df = select_non_null_keys(
        df, email, employer=label("employer_name", "upper")
    )
    contacts_df = materialize(
        filings_df.groupBy("employer", "email").count(), "employer-mailboxes"
    )
    employers_df = contacts_df.groupBy("employer").agg(F.sum("count").alias("rows"))
    grouped_df = _with_group_name(
        employers_df,
        "employer",
        build_edges_by_shared_value(contacts_df, "employer", ["email"]),
    )
    group_sizes_df = grouped_df.groupBy("group_name").agg(
        F.count("*").alias("group_size"), F.sum("rows").alias("group_rows")
    )
    return join_lookup(
        grouped_df, hint_shuffle_join(group_sizes_df), ["group_name"]
    ).drop("rows")


def _normalize_alphanumeric(text: Column | str) -> Column:
    """Upper-case the text and keep only letters and digits. Return null if none remain."""
    return F.nullif(F.regexp_replace(F.upper(text), r"[^\p{L}\p{N}]+", ""), F.lit(""))


def _name_match_keys(name_column: str) -> Column:
    """Return the normalized name with and without its legal suffix. Both are needed, as a typo can be in the suffix."""
    without_suffix = F.regexp_replace(
        F.replace(name_column, F.lit(".")),
        rf"(?U)[\s,]++({'|'.join(LEGAL_FORMS)})\z",
        "",
    )
    return F.array_distinct(
        F.array_compact(
            F.array(
                _normalize_alphanumeric(name_column),
                _normalize_alphanumeric(without_suffix),
            )
        )
    )


def _links(attributes_df: DataFrame) -> DataFrame:
    """Build edges (``node``, ``other``) between similar names that share a qualifying match attribute.

    The attribute is a blocking key in every join, so only names that share it are paired. Each name is linked to an
    anchor, the smallest name with the same normalized form and attribute. Anchors that share a strong attribute are
    linked to each other if their normalized forms are one edit apart.
    """
    match_keys_df = attributes_df.withColumn(
        "form", F.explode(_name_match_keys("name"))
    )
    anchors_df = materialize(
        match_keys_df.groupBy("form", *_MATCH_KEY_COLUMNS).agg(
            F.min("name").alias("other")
        ),
        "name-anchors",
    )
    exact_matches_df = join_lookup(
        match_keys_df.withColumnRenamed("name", "node"),
        hint_shuffle_join(anchors_df),
        ["form", *_MATCH_KEY_COLUMNS],
    )
    fuzzy_matches_df = (
        find_one_edit_pairs(
            anchors_df.filter(F.col("kind").isin(*STRONG_EVIDENCE)),
            "form",
            within=_MATCH_KEY_COLUMNS,
        )
        .join(
            hint_shuffle_join(anchors_df.toDF("name_a", *_MATCH_KEY_COLUMNS, "node")),
            ["name_a", *_MATCH_KEY_COLUMNS],
        )
        .join(
            hint_shuffle_join(anchors_df.toDF("name_b", *_MATCH_KEY_COLUMNS, "other")),
            ["name_b", *_MATCH_KEY_COLUMNS],
        )
    )
    return union_all(
        matches_df.select("node", "other")
        for matches_df in (exact_matches_df, fuzzy_matches_df)
    )


def resolve_employers(df: DataFrame, previous_df: DataFrame | None = None) -> DataFrame:
    """Map each ``spelling`` (a trimmed employer name) to an ``employer_id`` and ``canonical_name``.

    Spellings that differ only in case are the same employer. Others are matched, directly or transitively, on name
    similarity and shared attributes. The canonical name is the most frequent spelling. ``spelling_rows``,
    ``spellings`` and ``employer_rows`` count rows per spelling, spellings per employer and rows per employer.

    The ID is a hash of the name on the employer's earliest decision, so it normally stays stable across releases.
    Pass an earlier result as ``previous_df`` to guarantee this: its spellings stay grouped and keep their ID, even
    if they have no rows in ``df``. If new matches merge two existing employers, the larger one's ID is kept.
    """
    attributes = {
        "address": _normalize_alphanumeric("employer_address1"),
        "mailbox": email_address("employer_poc_email"),
        "person": _normalize_alphanumeric(
            F.concat("employer_poc_first_name", "employer_poc_last_name")
        ),
    }
    decision_date = as_timestamp(df, "decision_date").alias("decided")
    filings_df = select_non_null_keys(
        df,
        decision_date,
        *(expr.alias(name) for name, expr in attributes.items()),
        spelling=label("employer_name"),
    )
    observed_df = filings_df.groupBy("spelling", *attributes).agg(
        F.count("*").alias("count"), F.min("decided").alias("decided")
    )
    observed_df = materialize(observed_df, "spellings").withColumn(
        "name", F.upper("spelling")
    )
    attributes_df = observed_df.withColumn(
        "contact", F.concat("mailbox", F.lit(" "), "person")
    )
    edges_df = _links(
        attributes_df.unpivot("name", [*attributes, "contact"], *_MATCH_KEY_COLUMNS)
        .dropna()
        .distinct()
    )

    # Each employer takes its smallest ID candidate: an existing ID if there is one, else the hash of its earliest name.
    first_seen = F.coalesce("decided", F.expr("TIMESTAMP_NTZ '9999-12-31'"))
    id_candidates_df = observed_df.select(
        "name",
        "spelling",
        "count",
        _employer_id_candidate(F.lit(-1), first_seen, F.md5("name")),
    )
    if previous_df is not None:
        previous_df = previous_df.withColumn("name", F.upper("spelling"))
        edges_df = edges_df.union(
            build_edges_by_shared_value(previous_df, "name", ["employer_id"])
        )
        previous_candidate = _employer_id_candidate(
            F.col("employer_rows"), F.lit(None), F.col("employer_id")
        )
        id_candidates_df = id_candidates_df.union(
            previous_df.select("name", "spelling", F.lit(0), previous_candidate)
        )
    spellings_df = id_candidates_df.groupBy("name", "spelling").agg(
        F.sum("count").alias("spelling_rows"), F.min("claim").alias("claim")
    )
    grouped_df = _with_group_name(spellings_df, "name", edges_df)
    employers_df = grouped_df.groupBy("group_name").agg(
        F.min("claim").employer_id.alias("employer_id"),
        F.min(F.struct(-F.col("spelling_rows"), "spelling")).spelling.alias(
            "canonical_name"
        ),
        F.count("*").alias("spellings"),
        F.sum("spelling_rows").alias("employer_rows"),
    )
    identities_df = join_lookup(
        grouped_df, hint_shuffle_join(employers_df), ["group_name"]
    )
    output_columns = (
        "spelling",
        "employer_id",
        "canonical_name",
        "spelling_rows",
        "spellings",
        "employer_rows",
    )
    return materialize(identities_df.select(*output_columns), "identities")


def _employer_id_candidate(
    previous_row_count: Column, first_seen: Column, employer_id: Column
) -> Column:
    sort_fields = (-previous_row_count.cast("long")).alias("rank"), first_seen.cast(
        "timestamp_ntz"
    ).alias("first_seen")
    return F.struct(*sort_fields, employer_id.alias("employer_id")).alias("claim")


def with_canonical_names(
    df: DataFrame, identities_df: DataFrame, column: str = "employer_name"
) -> DataFrame:
    """Replace each employer name with its ``canonical_name`` from ``resolve_employers``. Keep unmatched names as is."""
    keyed_df = df.withColumn("spelling", label(column))
    joined_df = join_lookup(
        keyed_df,
        broadcast_by_row_count(identities_df.select("spelling", "canonical_name")),
        ["spelling"],
    )
    return joined_df.withColumn(column, F.coalesce("canonical_name", column)).drop(
        "spelling", "canonical_name"
    )
