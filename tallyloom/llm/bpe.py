"""Linear-time byte-level BPE encoding and decoding for rank files in tiktoken's format.

Standard BPE repeatedly merges the lowest-ranked pair, which is not linear. However, its output is
the only tokenisation in which all adjacent tokens are compatible, meaning that running BPE on just
their bytes gives the same two tokens. The encoder therefore tries the longest token at each
position, found by an Aho-Corasick automaton, and backtracks to shorter ones until all adjacent
pairs are compatible. Bytes are stored as Latin-1 strings, one character per byte, because the
automaton operates on strings.
"""

from __future__ import annotations

import base64
import math
import re
from array import array
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tallyloom.functions.columns import ColumnOrName
from tallyloom.llm.frames import sanitize_text
from tallyloom.llm.vocabularies import read_vocabulary
from tallyloom.llm.workers import (
    BoundedCache,
    WorkerSingleton,
    as_list,
    as_list_array,
    sliced_udf,
)

# The pre-tokenisation pattern of GPT-2 and vocabularies based on it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The letters and numbers added after Unicode 16. tiktoken splits them as symbols.
_NEWER_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_REPLACEMENT_CHARACTER = "\ufffd"


class BytePairCodec:
    """Column functions that encode and decode with the ranks in the file at ``ranks_path``.

    Both are row-wise, so they need no shuffle and give duplicate rows identical results.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        ranks = parse_ranks(read_vocabulary(spark, ranks_path))
        self._encoder = WorkerSingleton(spark, BacktrackingEncoder, ranks, pattern)
        self._spellings = WorkerSingleton(spark, _spellings, ranks)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids, with no special tokens. Null or empty text gives ``[]``."""
        return sliced_udf(self.encode_array, "array<int>")(sanitize_text(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes (empty for a null array). Null or unknown ids become U+FFFD."""
        return sliced_udf(self.decode_array, "binary")(ids)

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of non-null texts, for callers already in a Python worker."""
        return self._encoder.get().encode(texts)

    def decode_array(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists, for callers already in a Python worker."""
        token_bytes = self._spellings.get()
        unknown_id = len(token_bytes) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pc.binary_join(as_list_array(tokens, lengths), b"")


def parse_ranks(content: bytes) -> dict[str, int]:
    """Parse ``<base64 token> <rank>`` lines into a map from Latin-1 token to rank (its id)."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
    }
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class BacktrackingEncoder:
    """Worker-side BPE encoder that caches pre-token encodings and pair compatibility checks."""

    def __init__(self, ranks: dict[str, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._automaton = ahocorasick.Automaton()
        for token in ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._histories = BoundedCache(self._merge_history)
        self._fits = BoundedCache(self._is_compatible)
        self._packed = BoundedCache(
            lambda piece: array("i", self.encode_piece(piece.encode())).tobytes()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        has_newer_chars = pc.match_substring_regex(texts, _NEWER_CHARACTERS).to_pylist()
        pieces_by_text = map(self._pre_tokens, as_list(texts), has_newer_chars)
        buffers = [
            b"".join(map(self._packed.__getitem__, pieces)) for pieces in pieces_by_text
        ]
        ids = np.frombuffer(b"".join(buffers), np.int32)
        return as_list_array(
            ids, np.array([len(buffer) // ids.itemsize for buffer in buffers])
        )

    def encode_piece(self, piece_bytes: bytes) -> list[int]:
        """Return the token ids for one pre-token.

        Each prefix has only one tokenisation whose adjacent tokens are all compatible, so the
        search reaches each position at most once.
        """
        piece = piece_bytes.decode("latin-1")
        if piece in self._ranks:
            return [self._ranks[piece]]
        # Untried candidate tokens starting at each position, longest last.
        candidates = [[] for _ in piece]
        for end_index, token in self._automaton.iter(piece):
            candidates[end_index + 1 - len(token)].append(token)

        tokens, position = [""], 0
        while position < len(piece):
            if not candidates[position]:
                position -= len(tokens.pop())
                continue
            token = candidates[position].pop()
            if self._fits[tokens[-1], token]:
                tokens.append(token)
                position += len(token)
        return [self._ranks[token] for token in tokens[1:]]

    def _pre_tokens(self, text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return self._split(text)
        masked = self._split(re.sub(_NEWER_CHARACTERS, _REPLACEMENT_CHARACTER, text))
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, masked), initial=0))
        ]

    def _is_compatible(self, pair: tuple[str, str]) -> bool:
        """Replay both tokens' merges in order and check that no cross-boundary merge comes first."""
        left = self._histories[pair[0]]
        right = self._histories[pair[1]]
        if not (left and right):
            return bool(right)
        left_step = right_step = 0
        while True:
            left_rank, _, tail = left[left_step]
            right_rank, head, _ = right[right_step]
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, token: str) -> list[tuple[float, str, str]]:
        """Return (next rank, first part, last part) for each step of merging a token's bytes.

        The list is empty if BPE merges cannot produce the token.
        """
        parts, history = list(token), []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            min_rank = min(ranks)
            if min_rank == math.inf:
                return []
            history.append((min_rank, parts[0], parts[-1]))
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (math.inf, token, token)] if token else []


def _spellings(ranks: dict[str, int]) -> pa.Array:
    """Build the id-to-bytes lookup table. The last entry is the replacement for unknown ids."""
    token_bytes = [_REPLACEMENT_CHARACTER.encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        token_bytes[rank] = token.encode("latin-1")
    return pa.array(token_bytes, pa.binary())
