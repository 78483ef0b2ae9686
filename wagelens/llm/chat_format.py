"""Format conversations for fine-tuning, with loss masks aligned by token offsets.

Each conversation is rendered in full, as ``<turn>role<text>text</turn>`` per turn, and encoded once. A binary search
over the token offsets then locates the tokens of each trained turn. The markers are special tokens, so no token
crosses a text boundary. Any marker or other special token inside a role or text is escaped with a backslash after its
first character. The escaping is reversible and prevents a text from injecting a turn.
"""

import hashlib
import re
from collections.abc import Collection, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.llm.bpe import Vocabulary
from wagelens.llm.chunks import to_list_array, map_chunks
from wagelens.llm.frames import expand_struct, filter_by_keys, text_or_empty
from wagelens.operators.running import add_running_sum
from wagelens.sources.scratch import materialize

TURN_START, TEXT_START, TURN_END = MARKERS = ("<turn>", "<text>", "</turn>")

_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_AUDITS_PER_BATCH = 10_000


class ChatTemplate:
    """Renders, encodes and parses individual conversations. The vocabulary must include the markers."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        escape_pattern = "|".join(
            rf"(?<={re.escape(text[0])})(?=\\*{re.escape(text[1:])})"
            for text in vocabulary.special
        )
        self._seam = re.compile(escape_pattern)
        self._escaped_seam = re.compile(rf"(?:{escape_pattern})\\")
        self._openers = {text[0] for text in vocabulary.special}

    def escape(self, text: str) -> str:
        """Insert a backslash into every special token, including those that are already escaped."""
        return (
            self._seam.sub(r"\\", text)
            if any(first_char in text for first_char in self._openers)
            else text
        )

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._escaped_seam.sub("", text) if "\\" in text else text

    def format(
        self, turns: list[dict], trained_roles: Collection[str]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered conversation, its token ids and its loss mask."""
        rendered, spans = bytearray(), []
        for turn in turns:
            rendered += f"{TURN_START}{self.escape(turn['role'])}{TEXT_START}".encode()
            text = self.escape(turn["text"]).encode()
            if turn["role"] in trained_roles:
                spans.append((len(rendered), len(rendered) + len(text)))
            rendered += text + TURN_END.encode()
        formatted = rendered.decode()
        ids = self._vocabulary.encode(formatted)
        offsets = np.append(0, np.cumsum(self._vocabulary.token_lengths[ids]))
        mask = np.zeros(len(ids), bool)
        for start, stop in np.searchsorted(offsets, spans):
            mask[start:stop] = True
        return formatted, ids, mask

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into (role, text) pairs."""
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in _TURN_PATTERN.findall(formatted)
        ]

    def trained_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Decode and unescape each contiguous run of tokens selected by the loss mask."""
        runs = np.split(ids, np.flatnonzero(np.diff(mask, prepend=False)))[1::2]
        return (
            [
                self.unescape(text)
                for text in self._vocabulary.decode(to_list_array(runs))
            ]
            if runs
            else []
        )


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    trained_roles: Collection[str] = ("assistant",),
    max_part_bytes: int = 4 << 20,
) -> DataFrame:
    """Aggregate (``conv_id``, ``turn``, ``role``, ``text``) rows into ``formatted``, ``token_ids`` and ``loss_mask``.

    The loss mask selects only the texts of ``trained_roles``. Each conversation yields one row, with ``whole`` true
    and ``part`` 0. A conversation larger than ``max_part_bytes`` is instead split at turn boundaries into rows of
    about that size; concatenating them in ``part`` order gives exactly the unsplit result.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null id form one conversation. Other columns are
    ignored. Empty input produces empty output.
    """
    broadcast_vocab = vocabulary.with_special(MARKERS).broadcast(turns.sparkSession)

    def format_chunk(conversations: pa.Array) -> dict:
        template = ChatTemplate(broadcast_vocab.value)
        results = (
            template.format(conversation, trained_roles)
            for conversation in conversations.to_pylist()
        )
        texts, ids, masks = zip(*results, strict=True)
        return {
            "formatted": list(texts),
            "token_ids": to_list_array(ids),
            "loss_mask": to_list_array(masks),
        }

    sorted_turns = F.sort_array(
        F.collect_list(F.struct("unnumbered", "turn", "role", "text"))
    ).alias("turns")
    parts = (
        _assign_parts(turns, max_part_bytes)
        .groupBy("conv_id", "whole", "part")
        .agg(sorted_turns, F.sum("size").alias("size"))
    )
    fields = "formatted: string, token_ids: array<int>, loss_mask: array<boolean>"
    return expand_struct(
        parts, map_chunks(format_chunk, fields, F.col("turns"), F.col("size"))
    ).drop("turns", "size")


def audit_conversations(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Parse formatted conversations and compute digests for validating each against its source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text of the tokens selected by the loss mask. Digests must be computed
    sequentially, so the parts of a split conversation are streamed through a single task, one batch at a time.
    Unsplit conversations are not shuffled.
    """
    broadcast_vocab = vocabulary.with_special(MARKERS).broadcast(formatted.sparkSession)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(broadcast_vocab.value)
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        audits = (
            (conv_id, _audit_conversation(template, parts))
            for conv_id, parts in groupby(rows, itemgetter(0))
        )
        for audit_batch in batched(audits, _AUDITS_PER_BATCH):
            conv_ids, metrics = zip(*audit_batch, strict=True)
            yield pa.RecordBatch.from_pylist(list(metrics)).add_column(
                0, "conv_id", pa.array(conv_ids, conv_ids[0].type)
            )

    split_parts = (
        formatted.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered_parts = (
        formatted.filter("whole")
        .union(split_parts)
        .select("conv_id", "formatted", "token_ids", "loss_mask")
    )
    return ordered_parts.mapInArrow(
        audit_partition,
        f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, {_AUDIT_SCHEMA}",
    )


def _assign_parts(turns: DataFrame, max_part_bytes: int) -> DataFrame:
    """Add each turn's byte ``size``, its ``part`` number, and a ``whole`` flag marking unsplit conversations."""
    text_columns = [text_or_empty(name).alias(name) for name in ("role", "text")]
    rows = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *text_columns
    )
    rows = rows.withColumn(
        "size", F.octet_length("role") + F.octet_length("text") + sum(map(len, MARKERS))
    )
    sizes = rows.groupBy("conv_id").agg(F.sum("size").alias("size"))
    oversized_ids = materialize(
        sizes.filter(F.col("size") > max_part_bytes).select("conv_id"),
        "oversize-conversations",
    )
    unsplit_columns = {"whole": F.lit(True), "part": F.lit(0).cast("long")}
    if oversized_ids.isEmpty():
        return rows.withColumns(unsplit_columns)

    # Duplicate rows are interchangeable, so an arbitrary tiebreaker is safe. It lets a long run of them span several tasks.
    oversized_rows = filter_by_keys(
        rows, F.col("conv_id"), oversized_ids, "left_semi"
    ).withColumn("copy", F.monotonically_increasing_id())
    sort_columns = ["unnumbered", "turn", "role", "text", "copy"]
    oversized_rows = add_running_sum(
        materialize(oversized_rows, "long-conversations"),
        "end",
        F.col("size"),
        ["conv_id"],
        sort_columns,
    )
    oversized_rows = oversized_rows.withColumns(
        {
            "whole": F.lit(False),
            "part": F.floor((F.col("end") - F.col("size")) / max_part_bytes),
        }
    )
    unsplit_rows = filter_by_keys(
        rows, F.col("conv_id"), oversized_ids, "left_anti"
    ).withColumns(unsplit_columns)
    return unsplit_rows.unionByName(oversized_rows.drop("copy", "end"))


def _audit_conversation(
    template: ChatTemplate, parts: Iterator[tuple[pa.Scalar, ...]]
) -> dict:
    n_turns = loss_chars = formatted_chars = 0
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    for _, rendered, ids, mask in parts:
        formatted = rendered.as_py()
        turns = template.turns(formatted)
        loss_text = "".join(
            template.trained_texts(
                ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            )
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
    }
