"""Fuzzy matching of names at a Damerau-Levenshtein distance of one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.operators.joins import hint_shuffle_join
from wagelens.sources.scratch import materialize


def find_one_edit_pairs(
    names_df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return every pair of names ``name_a`` < ``name_b`` that differ by one insertion, substitution or transposition.

    Each name is expanded into variants: the name itself and each of its single-character deletions. Two names
    are one edit apart if and only if they share a variant that results from deleting

    - characters at the same position: a substitution;
    - the same character at adjacent positions: a transposition;
    - a character from one name and none from the other: an insertion.

    All three are equi-join conditions, so the join produces only pairs that belong in the result. Only hashes are
    shuffled, regardless of name length, and the pairs are then verified against the full names. The ``within``
    columns are blocking keys included in every hash: only names that agree on them are paired, and they are
    included in the output.
    """
    blocking_key = F.struct(F.lit(0), *within).alias("scope")
    names_df = names_df.select(F.col(column).alias("name"), blocking_key).withColumn(
        "id", F.xxhash64("scope", "name")
    )
    variants_df = (
        names_df.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.length("name")))
        )
        .selectExpr(
            "id",
            "position",
            "if(position = 0, -1, ascii(substring(name, position, 1))) AS lost",
            "if(position = 0, id, xxhash64(scope, overlay(name, '', position, 1))) AS rest",
        )
        .withColumn("sharers", F.count("*").over(Window.partitionBy("rest")))
        .filter("sharers > 1")
    )
    variants_df = materialize(variants_df, "shared-rests")
    wildcard = -2
    right_df = variants_df.selectExpr(
        "rest",
        "id AS id_b",
        "lost AS lost_b",
        f"stack(2, position, {wildcard}, position, lost) AS (at, character)",
    )
    left_df = variants_df.selectExpr(
        "rest",
        "id AS id_a",
        "lost AS lost_a",
        f"stack(3, position, {wildcard}, position + 1, lost, 0, -1) AS (at, character)",
    )
    is_canonical_pair = F.when(
        F.col("character") < 0, F.col("lost_a") > F.col("lost_b")
    ).otherwise(True)
    transposed = F.expr("overlay(a, reverse(substring(a, at - 1, 2)), at - 1)")
    return (
        left_df.join(hint_shuffle_join(right_df), ["rest", "at", "character"])
        .filter(is_canonical_pair)
        .join(hint_shuffle_join(names_df.toDF("a", "scope", "id_a")), "id_a")
        .join(hint_shuffle_join(names_df.toDF("b", "scope_b", "id_b")), "id_b")
        .filter("a != b AND scope = scope_b")
        .filter(
            (F.levenshtein("a", "b", 1) == 1)
            | ((F.col("character") >= 0) & (transposed == F.col("b")))
        )
        .selectExpr(
            "least(a, b) AS name_a",
            "greatest(a, b) AS name_b",
            *(f"scope.{name}" for name in within),
        )
        .distinct()
    )
