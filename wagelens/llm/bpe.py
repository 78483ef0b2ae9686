"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that BPE
leaves the pair unchanged. Each prefix of a word therefore has a unique last token: among the tokens ending there,
found with an Aho-Corasick automaton, it is the one compatible with the last token of the preceding prefix.
Backtracking from the end of the word yields the same ids as pairwise merging, in linear time.
"""

import json
import math
import os
import pickle
import re
import unicodedata
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import count, groupby, islice
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from wagelens.llm.chunks import to_list_array, map_chunks, map_texts
from wagelens.llm.frames import expand_struct

# Pre-tokenization pattern used by byte-level tokenizers. Tokens never cross word boundaries.
_WORD = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode has letters only in its first four planes.
_END_OF_LETTERS = 0x40000

# Per-worker cache limits: the maximum entries in each of the word and pair caches, and the longest word to cache.
_REMEMBERED = 170_000
_REMEMBERED_LENGTH = 48


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, (left, right, merged) id triples in rank order, and special token ids."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> "Vocabulary":
        """Load a byte-level BPE file in ``tokenizers`` format. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        _require_plain_byte_level(spec)
        # The file stores visible bytes as themselves and maps all others to code points from 256 upward.
        placeholder_codes = count(256)
        is_visible = [
            chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)
        ]
        char_to_byte = {
            chr(byte if is_visible[byte] else next(placeholder_codes)): byte
            for byte in range(256)
        }
        ids = spec["model"]["vocab"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, text))
            for text, token_id in ids.items()
            if text not in special
        }
        id_to_bytes |= {token_id: text.encode() for text, token_id in special.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            merges,
            special,
        )

    def with_special(self, special_tokens: Sequence[str]) -> "Vocabulary":
        """Return a copy with additional special tokens, assigned the next available ids."""
        new_tokens = [text for text in special_tokens if text not in self.special]
        special = self.special | dict(zip(new_tokens, count(len(self.tokens))))
        return Vocabulary(
            [*self.tokens, *map(str.encode, new_tokens)], self.merges, special
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        return self.encoder.encode(text)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        unknown_id = len(self.tokens)
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._bytes.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        offsets = np.cumsum(
            [0, *pc.list_value_length(ids).fill_null(0).to_pylist()], dtype=np.int32
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    @cached_property
    def encoder(self) -> "Encoder":
        """The encoder. For a broadcast vocabulary, each worker builds it once and reuses it and its caches across tasks."""
        return Encoder(self)

    @cached_property
    def token_lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return pc.binary_length(self._bytes).to_numpy()

    @cached_property
    def _bytes(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.binary())

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the vocabulary to the workers. The payload is about the size of the tokenizer file."""
        return spark.sparkContext.broadcast(_SelfContainedPickle(replace(self)))


class _SelfContainedPickle:
    """Wrapper that unpickles as its wrapped value, even on executors where the value's class is not installed."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    with_decoded: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` for each row's full text, and optionally the round-tripped ``decoded`` text, without a shuffle.

    Special tokens in the text map to their own ids; none are inserted. Null or empty text yields no tokens. Duplicate
    rows are encoded identically. Existing columns are preserved unless an output column has the same name.
    """
    broadcast_vocab = vocabulary.broadcast(docs.sparkSession)

    def encode_chunk(texts: pa.Array) -> dict:
        ids = to_list_array(
            [broadcast_vocab.value.encode(text) for text in texts.to_pylist()]
        )
        return {"token_ids": ids} | (
            {"decoded": broadcast_vocab.value.decode(ids)} if with_decoded else {}
        )

    fields = "token_ids: array<int>" + (", decoded: string" if with_decoded else "")
    return expand_struct(docs, map_texts(encode_chunk, fields, text_column))


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the text of each row's token ids, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = vocabulary.broadcast(df.sparkSession)

    def decode_chunk(ids: pa.Array) -> dict:
        return {"decoded": broadcast_vocab.value.decode(ids)}

    return expand_struct(
        df,
        map_chunks(
            decode_chunk,
            "decoded: string",
            F.col(ids_column),
            4 * F.array_size(ids_column),
        ),
    )


class _BoundedCache(dict):
    """Memoizes a function. When full, evicts the newer half of its entries, since frequent keys tend to appear early."""

    def __init__(self, func: Callable):
        super().__init__()
        self._function = func

    def __missing__(self, key):
        result = self._function(key)
        if len(key) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED:
                oldest_entries = list(islice(self.items(), _REMEMBERED // 2))
                self.clear()
                self.update(oldest_entries)
            self[key] = result
        return result


class Encoder:
    """Encodes individual texts within a Spark task."""

    def __init__(self, vocabulary: Vocabulary):
        self._special = vocabulary.special
        longest_first = sorted(self._special, key=len, reverse=True)
        self._split_special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split
        self._word = regex.compile(_WORD)
        self._recent_letter = _recent_letter()

        # Map each token that BPE can produce to the rank and the left and right inputs of the merge that creates it.
        lengths = vocabulary.token_lengths.tolist()
        ranks = {}
        non_special_ids = set(range(len(lengths))) - set(self._special.values())
        origins = {
            token: (-1, token, token)
            for token in non_special_ids
            if lengths[token] == 1
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                left in origins
                and right in origins
                and _is_compatible_pair(ranks, origins, (left, right))
            ):
                ranks[left, right] = rank
                origins[merged] = rank, left, right
        automaton = ahocorasick.Automaton()
        for token in origins:
            automaton.add_word(vocabulary.tokens[token].decode("latin-1"), token)
        automaton.make_automaton()
        self._words = _BoundedCache(
            partial(
                _encode_word,
                automaton,
                lengths,
                _BoundedCache(partial(_is_compatible_pair, ranks, origins)),
            )
        )

    def words(self, text: str) -> list[str]:
        """Pre-tokenize a text that contains no special tokens into words."""
        if not text.isascii() and self._recent_letter.search(text):
            # Defer to `tokenizers`: whether it treats a recently added character as a letter depends on its Unicode version.
            return [
                text[start:stop]
                for _, (start, stop) in ByteLevel(
                    add_prefix_space=False
                ).pre_tokenize_str(text)
            ]
        return self._word.findall(text)

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        packed_ids = []
        for i, part in enumerate(self._split_special(text)):
            if i % 2:
                packed_ids.append(array("i", [self._special[part]]).tobytes())
            else:
                packed_ids.extend(map(self._words.__getitem__, self.words(part)))
        return np.frombuffer(b"".join(packed_ids), np.int32)


def _encode_word(
    automaton: ahocorasick.Automaton,
    lengths: list[int],
    compatible: _BoundedCache,
    word: str,
) -> bytes:
    """Encode a word as packed token ids. ``last_token[i]`` is the last token of the prefix ending at byte ``i``."""
    byte_chars = word.encode().decode("latin-1")
    last_token = [None] * len(byte_chars)
    for end, token in automaton.iter(byte_chars):
        if last_token[end] is None and (
            (prev_end := end - lengths[token]) < 0
            or compatible[last_token[prev_end], token]
        ):
            last_token[end] = token
    ids, end = array("i"), len(byte_chars) - 1
    while end >= 0:
        ids.append(last_token[end])
        end -= lengths[last_token[end]]
    ids.reverse()
    return ids.tobytes()


def _is_compatible_pair(ranks: dict, origins: dict, pair: tuple[int, int]) -> bool:
    """Return whether BPE leaves a token pair unchanged.

    Undoes both tokens' merges, latest first, checking that no merge across their boundary would have applied earlier.
    Among merges of equal rank, the leftmost applies first.
    """
    (left, right), rank_limit = pair, math.inf
    while ranks.get((left, right), math.inf) >= rank_limit:
        (left_rank, _, left_tail), (right_rank, right_head, _) = (
            origins[left],
            origins[right],
        )
        if left_rank > right_rank:
            left, rank_limit = left_tail, left_rank
        elif right_rank >= 0:
            right, rank_limit = right_head, right_rank + 1
        else:
            return True
    return False


def _recent_letter() -> re.Pattern:
    """Compile a pattern matching letters and digits that are newer than this Python's Unicode database."""
    letters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(_END_OF_LETTERS))))
    new_code_points = [
        ord(letter) for letter in letters if unicodedata.category(letter) == "Cn"
    ] + [_END_OF_LETTERS]
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(new_code_points), lambda entry: entry[1] - entry[0]
        )
    ]
    ranges = "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)
    return re.compile(f"[{ranges[0]}-{ranges[-1]}](?<=[{ranges}])")


def _require_plain_byte_level(spec: dict) -> None:
    """Raise ``ValueError`` for any setting that would make the token ids differ from the ``tokenizers`` library's."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_token_flags = [
        token.get(name)
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    if not is_byte_level or any(
        [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(model.get, unsupported_options),
            *added_token_flags,
        ]
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix space or word markers is supported"
        )
