"""Checks on the data itself: column profiles, and rows that would lose a value."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

from wagelens.functions.numbers import lenient_int
from wagelens.functions.pay import normalize_unit, parse_amount
from wagelens.functions.text import label
from wagelens.layout import AMOUNT_COLUMN, UNIT_COLUMN
from wagelens.operators.cleaning import clean, mark_outliers
from wagelens.operators.columns import (
    as_timestamp,
    coerce_dates,
    lowercase_columns,
    quote_identifier,
    require_columns,
    union_all,
    union_releases,
)
from wagelens.settings import DEFAULTS, CleaningRules

_CHECKED_DATE_COLUMNS = ("received_date", "decision_date", "begin_date", "end_date")
_CHECKED_COUNT_COLUMNS = ("total_worker_positions", "change_employer")
CHECKED_COLUMNS = sorted(
    [
        "case_number",
        *_CHECKED_DATE_COLUMNS,
        *_CHECKED_COUNT_COLUMNS,
        AMOUNT_COLUMN,
        UNIT_COLUMN,
    ]
)


def _type_category(data_type: DataType) -> str:
    kinds = {StringType: "text", NumericType: "number", TimestampNTZType: "timestamp"}
    return next(
        (kind for family, kind in kinds.items() if isinstance(data_type, family)),
        data_type.typeName(),
    )


def _count_non_nulls(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    names = [name for name in df.columns if name not in by]
    counts = ", ".join(f"count({quote_identifier(name)})" for name in names)
    per_column = F.map_from_arrays(
        F.lit([name.upper() for name in names]), F.expr(f"array({counts})")
    )
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("row_count"), per_column.alias("counts"))
        .select(
            *by, "row_count", F.explode("counts").alias("column_name", "non_null_count")
        )
    )


def _build_profile(stages: Mapping[str, DataFrame], counts: DataFrame) -> DataFrame:
    """List every column of every stage, with its summed counts or else zeros."""
    listed = [
        {
            "stage": stage,
            "column_name": field.name.upper(),
            "kind": _type_category(field.dataType),
        }
        for stage, df in stages.items()
        for field in df.schema
    ]
    figures = ("row_count", "non_null_count")
    sums = counts.groupBy("stage", "column_name").agg(
        *(F.sum(name).alias(name) for name in figures)
    )
    columns = counts.sparkSession.createDataFrame(pa.Table.from_pylist(listed))
    return columns.join(sums, ["stage", "column_name"], "left").fillna(0, figures)


def profile_columns(df: DataFrame, stage: str = "table") -> DataFrame:
    """Each column's ``kind`` and number of values, and the table's ``row_count``, from one aggregate."""
    return _build_profile(
        {stage: df}, _count_non_nulls(df).withColumn("stage", F.lit(stage))
    )


def profile_releases(
    releases: Mapping[str, DataFrame], rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Profile each release, their union (stage ``appended``) and the cleaned table (``clean``) in one pass.

    Only a release whose dates are still text is read a second time, since typing them loses values.
    """
    if taken := {"appended", "clean"} & releases.keys():
        raise ValueError(f"a release cannot be named {taken.pop()}")
    appended = union_releases(releases.values())
    counts = []
    for name, release in releases.items():
        # Counted one by one, releases need not have their wide rows copied into a union.
        typed = coerce_dates(lowercase_columns(release))
        absent = {
            column: F.lit(None)
            for column in appended.columns
            if column not in typed.columns
        }
        by_verdict = _count_non_nulls(
            mark_outliers(typed.withColumns(absent), rules), ["is_outlier"]
        )
        stages = [F.lit("appended"), F.when(~F.col("is_outlier"), "clean")]
        if coerce_dates(release) is release:
            stages.append(F.lit(name))
        else:
            counts.append(_count_non_nulls(release).withColumn("stage", F.lit(name)))
        counts.append(by_verdict.withColumn("stage", F.explode(F.array(stages))))
    return _build_profile(
        {**releases, "appended": appended, "clean": clean(appended, rules)},
        union_all(counts),
    )


def flag_invalid_columns(df: DataFrame) -> DataFrame:
    """Add ``bad_columns``: those whose value a report needs and cannot read. A date may be null."""
    require_columns(df, CHECKED_COLUMNS)
    bad = {
        "case_number": F.isnull(label("case_number")),
        AMOUNT_COLUMN: F.isnull(parse_amount(AMOUNT_COLUMN)),
        UNIT_COLUMN: F.isnull(normalize_unit(UNIT_COLUMN)),
        **{name: F.isnull(lenient_int(name)) for name in _CHECKED_COUNT_COLUMNS},
        **{
            name: F.isnotnull(name) & F.isnull(as_timestamp(df, name))
            for name in _CHECKED_DATE_COLUMNS
        },
    }
    # Under array_compact the checks are interpreted. Generated code for all nine is too long for the JVM to
    # compile, and runs at half the speed.
    return df.withColumn(
        "bad_columns",
        F.array_compact(F.array([F.when(bad[name], name) for name in CHECKED_COLUMNS])),
    )
