"""Hot key detection, so that only skewed keys incur the cost of being split across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.session import get_parallelism

# A key is hot if its row count exceeds both this share of an average task's rows and this absolute minimum.
_HOT_KEY_MIN_SHARE = 0.5
_HOT_KEY_MIN_ROWS = 1_000

# With this many buckets per task, a bucket that holds only rare keys stays far below that share.
_BUCKETS_PER_TASK = 16


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate for the rows whose key is too frequent for a single task. Scans the keys eagerly.

    Counting every key would shuffle them all, so rows are counted per hash bucket first, and a second pass
    counts only the keys in oversized buckets, if there are any. Fewer than two keys per task can be hot, regardless
    of the row count. If no key is hot, Spark prunes any plan branch that is filtered on the predicate.
    """
    num_tasks = get_parallelism(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    bucket = F.pmod(key_hash, F.lit(num_tasks * _BUCKETS_PER_TASK))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        _HOT_KEY_MIN_SHARE * sum(bucket_sizes.values()) / num_tasks, _HOT_KEY_MIN_ROWS
    )
    hot_buckets = [
        bucket_id
        for bucket_id, row_count in bucket_sizes.items()
        if row_count > threshold
    ]
    if not hot_buckets:
        return F.lit(False)
    hot_keys_df = (
        df.filter(bucket.isin(hot_buckets))
        .groupBy(key_hash.alias("key"))
        .count()
        .filter(F.col("count") > threshold)
    )
    return key_hash.isin([row.key for row in hot_keys_df.collect()])
