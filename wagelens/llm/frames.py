"""Schema-agnostic DataFrame helpers for appending columns, filtering by key and sampling."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.operators.joins import MAX_BROADCAST_ROWS, broadcast_by_row_count
from wagelens.sources.scratch import materialize

_LOTS = 1 << 53

# Blocked Bloom filter parameters: the maximum number of 64-bit rows, and the bits each key sets within one row.
_FILTER_ROWS, _BITS_PER_KEY = 1 << 20, 3

# Above this many keys, the Bloom filter's false positive rate would reach about 50%.
_MAX_FILTER_KEYS = 32 * _FILTER_ROWS


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in array functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing any existing columns with the same names.

    The struct is emitted by a single-row generator so that a filter on one of its fields does not re-evaluate it.
    """
    temp_column = "result" + "_" * max(map(len, df.columns), default=0)
    with_struct = df.select("*", F.explode_outer(F.array(struct)).alias(temp_column))
    return (
        with_struct.drop(*with_struct.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies a document even with duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows whose ``key`` is in ``keys``, a narrow single-column DataFrame.

    The join is null-safe and exact at any scale, with the strategy chosen by key count. A small key set is broadcast,
    avoiding a shuffle. Up to about 30 million keys, a fixed-size Bloom filter is broadcast and only the rows that pass
    it are shuffled for the exact join; ``left_anti`` then scans ``df`` twice. Above that, all rows are shuffled once.
    """
    key_column = "key" + "_" * max(map(len, df.columns))
    keys_df = materialize(keys.toDF(key_column), "keys")
    key_count = keys_df.count()

    def exact_join(left_df: DataFrame) -> DataFrame:
        return left_df.join(
            broadcast_by_row_count(keys_df, key_count),
            key.eqNullSafe(F.col(key_column)),
            how,
        )

    if not MAX_BROADCAST_ROWS < key_count <= _MAX_FILTER_KEYS:
        return exact_join(df)
    # Cast both sides to a common type, since equal values of different types hash differently.
    common_type = df.select(key).union(keys_df).schema[0].dataType
    slot, bits = _bloom_filter_position(F.col(key_column).cast(common_type))
    bloom_filter = F.broadcast(
        keys_df.groupBy(slot.alias(f"{key_column}slot")).agg(
            F.bit_or(bits).alias(f"{key_column}bits")
        )
    )
    slot, bits = _bloom_filter_position(key.cast(common_type))
    might_contain = (slot == F.col(f"{key_column}slot")) & (
        bits.bitwiseAND(F.col(f"{key_column}bits")) == bits
    )
    verified = exact_join(df.join(bloom_filter, might_contain, "left_semi"))
    return (
        verified
        if how == "left_semi"
        else df.join(bloom_filter, might_contain, "left_anti").union(verified)
    )


def _bloom_filter_position(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter row index and its bit mask within that row."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return F.pmod(key_hash, F.lit(_FILTER_ROWS)), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def lot(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1). The value is deterministic, so it is stable across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(_LOTS)) / _LOTS


def oversample_fraction(sample_size: int, total_rows: int) -> float:
    """Return a fraction that almost surely covers the ``sample_size`` lowest ``lot`` values.

    Pre-filtering by this fraction keeps the subsequent sort small.
    """
    return (1.2 * sample_size + 100) / max(total_rows, 1)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with the lowest ``lot(key)`` values, independent of partitioning."""
    candidates = df.filter(lot(key) < oversample_fraction(max_rows, df.count()))
    return candidates.distinct().orderBy(lot(key), *df.columns).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_column: str, text_column: str
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows of ``text`` and the non-id columns of ``labels``.

    The labels are sampled and broadcast, so only sampled texts are shuffled. If an id has several texts, the
    lexicographically greatest is kept. Texts with the same labels and MinHash are deduplicated the same way, so that
    a large cluster of near-duplicates cannot dominate the sample.
    """
    label_columns = [name for name in labels.columns if name != id_column]
    sampled_labels = bounded_sample(
        labels.dropna(subset=[id_column]).dropna(how="all", subset=label_columns),
        id_column,
        max_rows,
    )
    texts = docs.select(id_column, text_or_empty(text_column).alias("text")).join(
        F.broadcast(sampled_labels), id_column
    )
    max_text = F.max("text").alias("text")
    per_id = texts.groupBy(id_column, *label_columns).agg(max_text)
    return (
        per_id.groupBy(evaluate_once(F.split("text", " "), _min_hash), *label_columns)
        .agg(max_text)
        .select(*label_columns, "text")
    )


def _min_hash(words: Column) -> Column:
    """Return the minimum hash over all five-word shingles."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
    return F.array_min(
        F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, 5)))
    )
