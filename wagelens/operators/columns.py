"""Column name normalization, type coercion, and schema alignment across releases."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from wagelens.functions.dates import parse_date
from wagelens.functions.numbers import lenient_number
from wagelens.functions.text import WHITE_SPACE
from wagelens.layout import DATE_COLUMNS, STANDARD_COLUMNS


class LayoutError(ValueError):
    """Raised when a DataFrame is missing a required column or has duplicate column names."""


def normalize_column_name(name: str) -> str:
    """Trim and lower-case a column name for comparison."""
    return name.strip(WHITE_SPACE).lower()


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise LayoutError(f"column names collide: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Trim and upper-case column names, the convention for stored tables and exports."""
    return _rename_columns(df, [name.strip(WHITE_SPACE).upper() for name in df.columns])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names, the convention for operators and results."""
    return _rename_columns(df, [normalize_column_name(name) for name in df.columns])


def find_column(df: DataFrame, name: str) -> str | None:
    """Resolve a column name, ignoring case and surrounding whitespace. Return None if it is missing."""
    return next(
        (
            column
            for column in df.columns
            if normalize_column_name(column) == normalize_column_name(name)
        ),
        None,
    )


def present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve the given names against the schema, skipping missing columns and duplicates."""
    return list(dict.fromkeys(filter(None, (find_column(df, name) for name in names))))


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with a ``LayoutError`` listing every missing column."""
    if missing_columns := [
        name for name in dict.fromkeys(names) if find_column(df, name) is None
    ]:
        raise LayoutError(f"columns are absent: {', '.join(missing_columns)}")
    return df


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, with normalized names. Raise ``LayoutError`` if any is missing."""
    require_columns(df, names)
    return df.select(
        *(
            named(find_column(df, name)).alias(normalize_column_name(name))
            for name in names
        )
    )


def column_or_null(df: DataFrame, name: str) -> Column:
    """Return the column, or a null string literal if it is missing."""
    resolved_name = find_column(df, name)
    return F.lit(None).cast("string") if resolved_name is None else named(resolved_name)


def _column_has_type(df: DataFrame, name: str, *types: type) -> bool:
    resolved_name = find_column(df, name)
    return resolved_name is not None and isinstance(
        df.schema[resolved_name].dataType, types
    )


def as_timestamp(df: DataFrame, name: str) -> Column:
    """Convert the column to ``timestamp_ntz``, parsing it if needed. A missing column yields null."""
    column = column_or_null(df, name)
    if _column_has_type(df, name, TimestampNTZType, TimestampType, DateType):
        return column.cast("timestamp_ntz")
    return parse_date(column.cast("string"))


def as_number(df: DataFrame, name: str) -> Column:
    """Convert the column to double, parsing it if needed. NaN or a missing column yields null."""
    column = column_or_null(df, name)
    if _column_has_type(df, name, IntegralType):
        return column.cast("double")
    if _column_has_type(df, name, NumericType):
        return F.nanvl(column.cast("double"), F.lit(None))
    return lenient_number(column.cast("string"))


def coerce_dates(df: DataFrame, columns: Iterable[str] = DATE_COLUMNS) -> DataFrame:
    """Convert the date columns present in ``df`` to timestamps. Unparseable values become null."""
    date_columns = present_columns(df, columns)
    casts = {
        name: as_timestamp(df, name)
        for name in date_columns
        if not _column_has_type(df, name, TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def reorder_columns(df: DataFrame) -> DataFrame:
    """Put the standard columns first, in canonical order, followed by all other columns."""
    positions = {name: index for index, name in enumerate(STANDARD_COLUMNS)}
    ordered_columns = sorted(
        df.columns,
        key=lambda name: positions.get(normalize_column_name(name), len(positions)),
    )
    return (
        df if ordered_columns == df.columns else df.select(*map(named, ordered_columns))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_releases(releases: Iterable[DataFrame]) -> DataFrame:
    """Union releases without deduplicating, reconciling column name case, order and types.

    Date columns become timestamps. Any other column whose type differs between releases is cast to string.
    """
    normalized_dfs = [coerce_dates(lowercase_columns(release)) for release in releases]
    type_counts = Counter(
        name
        for name, _ in {
            column for release in normalized_dfs for column in release.dtypes
        }
    )
    if mixed_type_columns := [name for name, count in type_counts.items() if count > 1]:
        normalized_dfs = [
            _cast_to_string(release, present_columns(release, mixed_type_columns))
            for release in normalized_dfs
        ]
    return reorder_columns(union_all(normalized_dfs))


def _cast_to_string(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.withColumns({name: named(name).cast("string") for name in names})
