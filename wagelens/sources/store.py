"""Versioned Parquet tables with atomic, incremental commits."""

import json
import math
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.operators.columns import LayoutError, named, union_all
from wagelens.operators.joins import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    broadcast_by_row_count,
    hint_shuffle_join,
)
from wagelens.sources.files import Folder, get_input_bytes
from wagelens.sources.scratch import materialize, scratch_scope

MARKERS_FOLDER = "_commits"

# Target bucket size and maximum bucket count for keyed tables.
BUCKET_BYTES, _MAX_BUCKETS = 256 << 20, 65_536

# Number of appended folders in one tier that are compacted into a single folder in the next tier.
_FOLDERS_PER_TIER = 16

# Upserts add files to the buckets they touch. Those buckets are compacted once every this many commits.
_COMMITS_PER_COMPACTION = 16

# Tasks used to deduplicate each bucket's new rows, and the row count above which a skewed key is deduplicated first.
_TASKS_PER_BUCKET, _CROWDED_KEY_ROWS = 32, 100_000

# Number of rows covered by one Spark bitmap, at one bit per row.
_BITMAP_ROWS = 32_768

_BUCKET = "key_bucket"


@dataclass(frozen=True)
class _TableVersion:
    """Metadata stored in a commit marker. ``folders`` maps each live folder to its bucket, or its tier if unkeyed."""

    key: list[str]
    schema: dict = field(default_factory=StructType().jsonValue)
    number: int = 0
    label: str = ""
    last_folder: int = 0
    buckets: int = 1
    folders: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A single-writer table stored as numbered Parquet folders.

    Commits are atomic: each writes a new folder and then a marker file listing all live folders, so a failed job
    leaves the table unchanged and a read is a plain scan. Each commit has a unique label, such as a release or a
    batch number, which makes reruns idempotent. Neither reads nor commits list the commit history, and existing
    folders are never modified or deleted.

    By default, commits append and small folders are compacted in tiers. With a ``key``, commits upsert, replacing
    all existing rows with the same non-null key: rows are hash-bucketed by key, and only the affected buckets
    are rewritten. New rows are shuffled to their bucket, while existing rows are copied without a shuffle.
    With ``snapshots``, each commit overwrites the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: Sequence[str] = (),
        snapshots: bool = False,
        partition_by: Sequence[str] = (),
    ):
        self.spark, self.path = spark, path
        self.key = list(key)
        self.snapshots = snapshots
        self.partition_by = list(partition_by)
        self._markers = Folder(spark, f"{path}/{MARKERS_FOLDER}")
        self._labels = Folder(spark, f"{path}/_labels")
        self._seen = _TableVersion(self.key)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().number > 0

    def has_label(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return label == self._latest().label or self._labels.has(_label_filename(label))

    def commit(
        self,
        rows: DataFrame,
        label: str,
        *,
        distinct: bool = False,
        expected_bytes: int = 0,
    ) -> bool:
        """Commit the rows, adding any new columns to the schema. Return False without writing if the label exists.

        With ``distinct``, the input is deduplicated, which may scan it several times. ``expected_bytes`` is its
        estimated size as Parquet, used to choose the bucket count on the first commit to a keyed table.
        """
        if not label:
            raise ValueError("a commit needs a label")
        if self.has_label(label):
            return False
        current = self._latest()
        root = Folder(self.spark, self.path)
        next_folder = next(
            number
            for number in count(current.last_folder + 1)
            if not root.has(f"commit={number}")
        )
        schema = _merge_schemas(
            StructType.fromJson(current.schema), rows.schema
        ).jsonValue()
        pending = replace(
            current,
            schema=schema,
            number=current.number + 1,
            label=label,
            last_folder=next_folder,
        )
        if self.snapshots:
            pending = replace(pending, folders={})
        if pending.key:
            version = self._upsert(rows, pending, distinct, expected_bytes)
        else:
            version = self._append(rows.distinct() if distinct else rows, pending)
        # The latest label is looked up in its marker, so write its label file before publishing a newer marker.
        if current.label and not self._labels.has(_label_filename(current.label)):
            self._labels.publish_text(_label_filename(current.label), "")
        self._markers.publish_text(
            _marker_filename(version.number), json.dumps(asdict(version))
        )
        return True

    def read(self, if_empty: StructType | None = None) -> DataFrame:
        """Read the latest version. With no commits, return an empty DataFrame of schema ``if_empty``, or raise."""
        version = self._readable(if_empty)
        return self._scan(version, version.folders)

    def read_keys(
        self, keys_df: DataFrame, if_empty: StructType | None = None
    ) -> DataFrame:
        """Read the current rows whose key is in the materialized ``keys_df``, scanning only the matching buckets."""
        version = self._readable(if_empty)
        df = self._scan(version, _get_affected_folders(version, keys_df))
        return df.join(
            broadcast_by_row_count(keys_df.select(version.key)),
            version.key,
            "left_semi",
        )

    def unused_folders(self) -> list[str]:
        """List the folders the latest version does not reference. They can be deleted while no job is writing."""
        live_folders = self._latest().folders
        live_commits = {folder.partition("/")[0] for folder in live_folders}
        commits = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("commit=")
        ]
        buckets = (
            folder for name in live_commits for folder in self._bucket_folders(name)
        )
        return sorted(
            f"{self.path}/{folder}"
            for folder in {*commits, *buckets} - live_commits - live_folders.keys()
        )

    def _latest(self) -> _TableVersion:
        """Find the latest version by exponential search, which relies on markers being numbered consecutively."""

        def is_missing(offset: int) -> bool:
            return not self._markers.has(_marker_filename(self._seen.number + offset))

        upper_bound = next(
            offset for offset in (1 << power for power in count()) if is_missing(offset)
        )
        if num_new := bisect_left(range(1, upper_bound), True, key=is_missing):
            self._seen = _TableVersion(
                **json.loads(
                    self._markers.read_text(
                        _marker_filename(self._seen.number + num_new)
                    )
                )
            )
        return self._seen

    def _readable(self, if_empty: StructType | None) -> _TableVersion:
        if (version := self._latest()).number:
            return version
        if if_empty is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return replace(version, schema=if_empty.jsonValue())

    def _scan(self, version: _TableVersion, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not (paths := [f"{self.path}/{folder}" for folder in folders]):
            return self.spark.createDataFrame([], schema).limit(0)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*map(named, schema.names))

    def _append(self, rows: DataFrame, pending: _TableVersion) -> _TableVersion:
        tiers = list(pending.folders.values())
        target_tier = next(
            tier for tier in count() if tiers.count(tier) < _FOLDERS_PER_TIER - 1
        )
        retained_folders = {
            folder: tier
            for folder, tier in pending.folders.items()
            if tier >= target_tier
        }
        if folders_to_compact := pending.folders.keys() - retained_folders.keys():
            rows = union_all([self._scan(pending, folders_to_compact), rows]).hint(
                "rebalance", *self.partition_by
            )
        return replace(
            pending,
            folders=retained_folders
            | {self._write(rows, pending, self.partition_by): target_tier},
        )

    def _upsert(
        self,
        rows: DataFrame,
        pending: _TableVersion,
        distinct: bool,
        expected_bytes: int,
    ) -> _TableVersion:
        if not pending.folders:
            pending = _scale_buckets(pending, expected_bytes)
            return replace(
                pending,
                folders=self._write_buckets(
                    _repartition_by_bucket(rows, pending, distinct), pending
                ),
            )
        with scratch_scope():
            rows = materialize(rows, "commit")
            affected_folders = _get_affected_folders(pending, rows)
            retained_folders = {
                folder: bucket
                for folder, bucket in pending.folders.items()
                if folder not in affected_folders
            }
            # A single folder is cheap to shuffle, unless it is an initial commit that has not been bucketed yet.
            should_compact = (
                len(affected_folders) == 1
                or pending.number % _COMMITS_PER_COMPACTION == 0
            )
            if not retained_folders:
                # The whole table is rewritten anyway, so the bucket count can be scaled to its size at no extra cost.
                total_bytes = get_input_bytes(rows) + sum(
                    Folder(self.spark, f"{self.path}/{folder}").size()
                    for folder in affected_folders
                )
                pending = _scale_buckets(
                    replace(pending, buckets=1) if should_compact else pending,
                    total_bytes,
                )
            existing_df = self._scan(pending, affected_folders)
            if affected_folders:
                existing_df = _anti_join_keys(existing_df, rows.select(pending.key))
            if should_compact:
                merged_df = _repartition_by_bucket(
                    union_all([existing_df, rows.distinct() if distinct else rows]),
                    pending,
                )
            else:
                merged_df = union_all(
                    [existing_df, _repartition_by_bucket(rows, pending, distinct)]
                )
            return replace(
                pending,
                folders=retained_folders | self._write_buckets(merged_df, pending),
            )

    def _write_buckets(self, rows: DataFrame, pending: _TableVersion) -> dict[str, int]:
        bucketed_df = rows.withColumn(_BUCKET, _bucket_id(pending))
        return self._bucket_folders(
            self._write(bucketed_df, pending, [_BUCKET, *self.partition_by])
        )

    def _write(
        self, rows: DataFrame, pending: _TableVersion, partition_by: list[str]
    ) -> str:
        folder = f"commit={pending.last_folder}"
        rows.write.parquet(
            f"{self.path}/{folder}", partitionBy=partition_by, compression="snappy"
        )
        return folder

    def _bucket_folders(self, folder: str) -> dict[str, int]:
        names = (
            name
            for name in Folder(self.spark, f"{self.path}/{folder}").names()
            if name.startswith(_BUCKET)
        )
        return {f"{folder}/{name}": int(name.partition("=")[2]) for name in names}


def _marker_filename(number: int) -> str:
    return f"{number:010d}.json"


def _label_filename(label: str) -> str:
    return f"label-{quote(label, safe='')}"


def _bucket_id(version: _TableVersion) -> Column:
    return F.pmod(F.hash(*version.key), F.lit(version.buckets))


def _scale_buckets(version: _TableVersion, size: int) -> _TableVersion:
    """Scale the bucket count to fit ``size`` bytes. An integer factor splits each bucket without mixing their rows."""
    factor = min(
        math.ceil(size / (version.buckets * BUCKET_BYTES)),
        _MAX_BUCKETS // version.buckets,
    )
    return replace(version, buckets=version.buckets * max(factor, 1))


def _repartition_by_bucket(
    rows: DataFrame, version: _TableVersion, distinct: bool = False
) -> DataFrame:
    """Repartition so that each task holds few buckets. With ``distinct``, deduplicate in the same shuffle."""
    if version.buckets == 1:
        return rows.distinct() if distinct else rows
    bucketed_df = rows.withColumn(_BUCKET, _bucket_id(version))
    if not distinct:
        return bucketed_df.hint("rebalance", _BUCKET).drop(_BUCKET)
    # Duplicates share a bucket and row hash, so they land in one partition while a key's other rows are spread out.
    hash_col = "hash" + "_" * max(map(len, rows.columns))
    hashed_df = _deduplicate_skewed_keys(bucketed_df, version.key).withColumn(
        hash_col, F.xxhash64(*map(named, rows.columns))
    )
    partitioned_df = hashed_df.repartitionByRange(
        version.buckets * _TASKS_PER_BUCKET, _BUCKET, hash_col
    )
    return partitioned_df.distinct().drop(_BUCKET, hash_col)


def _deduplicate_skewed_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate the rows of skewed keys. A plain ``distinct`` aggregates map-side, before they reach one task."""
    key_counts_df = rows.groupBy(F.hash(*key).alias("key_hash")).count()
    if not (
        skewed_hashes := key_counts_df.filter(F.col("count") > _CROWDED_KEY_ROWS)
        .agg(F.collect_list("key_hash"))
        .first()[0]
    ):
        return rows
    is_skewed = F.hash(*key).isin(skewed_hashes)
    return rows.filter(~is_skewed).union(rows.filter(is_skewed).distinct())


def _anti_join_keys(scan_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a Parquet scan whose key is not in the materialized ``keys_df``.

    If there are too many keys to broadcast, they are joined against only the scan's key columns, and the file
    positions of the matches are broadcast as bitmaps. Full rows are shuffled only above roughly 250 million rows.
    """
    if keys_df.count() <= MAX_BROADCAST_ROWS:
        return scan_df.join(F.broadcast(keys_df), keys_df.columns, "left_anti")
    metadata = scan_df.metadataColumn("_metadata")
    row_index = metadata["row_index"]
    block = F.floor(row_index / _BITMAP_ROWS)
    bit = row_index % _BITMAP_ROWS
    position_col = "place" + "_" * max(map(len, scan_df.columns))
    indexed_df = scan_df.withColumn(
        position_col,
        F.struct(
            metadata["file_path"].alias("file"), block.alias("block"), bit.alias("bit")
        ),
    )
    matches_df = indexed_df.join(
        hint_shuffle_join(keys_df), keys_df.columns, "left_semi"
    ).select(f"{position_col}.*")
    bitmaps_df = materialize(
        matches_df.groupBy("file", "block").agg(
            F.bitmap_construct_agg("bit").alias("bits")
        ),
        "replaced",
    )
    if bitmaps_df.count() * _BITMAP_ROWS // 8 > MAX_BROADCAST_BYTES:
        return scan_df.join(hint_shuffle_join(keys_df), keys_df.columns, "left_anti")
    position = indexed_df[position_col]
    byte = F.conv(
        F.hex(
            F.substring(bitmaps_df["bits"], (position["bit"] / 8).cast("int") + 1, 1)
        ),
        16,
        10,
    ).cast("int")
    join_condition = [
        position["file"] == bitmaps_df["file"],
        position["block"] == bitmaps_df["block"],
        F.getbit(byte, position["bit"] % 8) == 1,
    ]
    return indexed_df.join(F.broadcast(bitmaps_df), join_condition, "left_anti").drop(
        position_col
    )


def _get_affected_folders(version: _TableVersion, keys_df: DataFrame) -> set[str]:
    buckets = (
        set(keys_df.agg(F.collect_set(_bucket_id(version))).first()[0])
        if version.folders
        else ()
    )
    return {folder for folder, bucket in version.folders.items() if bucket in buckets}


def _merge_schemas(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    fields = {column.name: column for column in existing_schema}
    for column in incoming_schema:
        old_type = fields.setdefault(column.name, column).dataType.simpleString()
        new_type = column.dataType.simpleString()
        if old_type != new_type:
            raise LayoutError(f"{column.name} is stored as {old_type}, not {new_type}")
    return StructType(list(fields.values()))
