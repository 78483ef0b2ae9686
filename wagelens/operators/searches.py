"""Batch evaluation of many users' saved searches in one pass over the filings.

A search has ``search_id``, the arrays ``soc_targets``, ``job_title_keywords``, ``target_states`` and
``output_columns``, and ``change_employer_only``. A null array is treated as empty, and null elements are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from wagelens.functions.dates import to_the_second
from wagelens.functions.filings import count_cases, is_transfer
from wagelens.functions.text import label, normalize_text
from wagelens.layout import STATE_COLUMNS
from wagelens.operators.columns import named, union_all
from wagelens.operators.joins import broadcast_by_size, select_non_null_keys


def _compact_array(column: str) -> Column:
    return F.coalesce(F.array_compact(column), F.array())


def _lowercase_array(column: str) -> Column:
    return F.transform(_compact_array(column), lambda x: F.lower(x))


def match_searches(filings_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Join filings to the searches whose title, transfer and state filters they satisfy.

    The state is the join key, so a filing is compared only with searches that target one of its two states. It
    appears twice if a search targets both. The searches are broadcast if small enough; otherwise Spark
    splits a skewed state's filings across several tasks.
    """
    criteria_df = searches_df.withColumns(
        {
            "wanted_state": F.explode(
                F.array_distinct(_compact_array("target_states"))
            ),
            "occupations": _lowercase_array("soc_targets"),
            "keywords": _lowercase_array("job_title_keywords"),
        }
    )
    states = F.array_distinct(
        F.array(*(normalize_text(column, "upper") for column in STATE_COLUMNS))
    )
    candidates_df = filings_df.withColumns(
        {
            "occupation": normalize_text("soc_title", "lower"),
            "title": F.lower("job_title"),
            "transfer": is_transfer(),
        }
    ).withColumn("wanted_state", F.explode(states))
    transfer_matches = F.col("change_employer_only").eqNullSafe(False) | F.col(
        "transfer"
    )
    title_matches = (
        (F.array_size("keywords") == 0)
        | F.array_contains("occupations", F.col("occupation"))
        | F.exists("keywords", lambda keyword: F.contains("title", keyword))
    )
    return candidates_df.join(broadcast_by_size(criteria_df), "wanted_state").filter(
        transfer_matches & title_matches
    )


def validate_searches(searches_df: DataFrame, filings_df: DataFrame) -> DataFrame:
    """Add ``columns``, the lowercased output columns, and a rejection ``reason`` if a search cannot be exported."""
    unknown_columns = F.array_except(
        "columns", F.lit([name.lower() for name in filings_df.columns])
    )
    reason = F.when(F.array_size("columns") == 0, "no output columns").when(
        F.array_size(unknown_columns) > 0,
        F.concat(F.lit("unknown columns: "), F.array_join(unknown_columns, ", ")),
    )
    return searches_df.withColumn(
        "columns", _lowercase_array("output_columns")
    ).withColumn("reason", reason)


def build_search_lists(
    filings_df: DataFrame, valid_searches_df: DataFrame
) -> DataFrame:
    """Return the distinct result rows of each search that passed ``validate_searches``, as ``cells`` in its column order.

    A small initial job collects the columns that any search requests, so that the rest are pruned from the scan.
    """
    column_names = (
        valid_searches_df.select(F.explode("columns").alias("name"))
        .agg(F.sort_array(F.collect_set("name")))
        .first()[0]
    )
    fields = {field.name.lower(): field for field in filings_df.schema}

    def cast_to_string(name: str) -> Column:
        is_timestamp = isinstance(
            fields[name].dataType, (TimestampNTZType, TimestampType)
        )
        return (
            to_the_second(named(name)) if is_timestamp else named(name).cast("string")
        )

    positions = F.transform(
        "columns",
        lambda name: F.array_position(F.lit(column_names), name).cast("int") - 1,
    )
    matches_df = match_searches(
        filings_df, valid_searches_df.withColumn("positions", positions)
    )
    strings_df = matches_df.select(
        "search_id",
        "positions",
        F.explode(F.array(F.array(*map(cast_to_string, column_names)))).alias("texts"),
    )
    cells = F.transform("positions", lambda position: F.get("texts", position)).cast(
        "array<string>"
    )
    return strings_df.select("search_id", cells.alias("cells")).distinct()


def find_newly_matching_employers(
    previous_df: DataFrame, current_df: DataFrame, searches_df: DataFrame
) -> DataFrame:
    """Return, per search, the employers with a match in the current release and none in the previous one."""
    combined_df = union_all(
        [
            previous_df.withColumn("known", F.lit(True)),
            current_df.withColumn("known", F.lit(False)),
        ]
    )
    return (
        match_searches(
            select_non_null_keys(
                combined_df, "*", employer=label("employer_name", "upper")
            ),
            searches_df,
        )
        .groupBy("search_id", "employer")
        .agg(
            count_cases().alias("case_count"),
            F.min("received_date").alias("first_received"),
            F.max("known").alias("known"),
        )
        .filter("NOT known")
        .drop("known")
    )
