"""The exact token count of every prefix of a text, by dynamic programming over a byte-level BPE vocabulary.

A row of tokens is the encoding of its bytes exactly if every two neighbours are the encoding of theirs. So a
prefix ends in the one token that is a suffix of it and may follow the last token of what remains, and it counts
one token more than that remainder. With these counts stored, "how long is the text if cut here?" and "how much of
it fits this budget?" are lookups. Cutting the encoding of the whole text answers neither, because a text that is
cut inside a word ends in other tokens.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kibblefit.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    get_bytes_and_offsets,
    map_batches,
    segment_sums,
    iter_text_blocks,
)
from kibblefit.llm.corpus import select_texts
from kibblefit.llm.tokenizing import WordCache, cache_per_worker, pretokenize

# Per-worker size limit for each of the prefix and token-pair caches.
_MAX_CACHE_SIZE = 170_000

# Contractions that byte-level pre-tokenization keeps in one piece only when they are complete.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_TWO_SPACES_PATTERN = re.compile(r"[^\S\x1c-\x1f]{2}")


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return doc_id, n_bytes and ``prefix_tokens`` for each row of ``docs``.

    ``prefix_tokens[k]`` (zero-based) is the token count of the first ``k`` characters under ``tokenizer``, the JSON
    definition of a byte-level BPE. No special tokens are added; one that appears literally in the text counts as one
    token. A null or empty text gives ``[0]``. Each row is processed independently and in full, so null ids and
    duplicate rows pass through, and an empty table gives an empty result.
    """
    _require_byte_level_bpe(tokenizer)
    get_word_cache = cache_per_worker(
        docs.sparkSession,
        lambda definition: WordCache(PrefixCounter(definition).steps),
        tokenizer,
    )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            deltas, offsets = get_word_cache().spell(pretokenize(block["text"]))
            resets = np.concatenate([[0], -segment_sums(deltas, offsets)[:-1]])
            counts = np.cumsum(np.insert(deltas, offsets[:-1], resets), dtype=np.int32)
            n_bytes = np.diff(get_bytes_and_offsets(block["text"])[1])
            yield block["doc_id"], n_bytes, to_list_array(
                counts, offsets + np.arange(len(offsets))
            )

    return map_batches(
        select_texts(docs),
        count_partition,
        "doc_id long, n_bytes long, prefix_tokens array<int>",
    )


def total_tokens(prefix_tokens: Column) -> Column:
    return F.element_at(prefix_tokens, -1).cast("long")


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text if it is shorter."""
    return F.get(
        prefix_tokens, F.least(F.lit(n_chars), F.size(prefix_tokens) - 1).cast("int")
    ).cast("long")


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens, or null for a negative budget.

    Counts can decrease as a word is completed, so a shorter prefix may still exceed the budget.
    """
    max_chars = F.array_max(
        F.transform(
            prefix_tokens, lambda count, n_chars: F.when(count <= budget, n_chars)
        )
    )
    return (
        F.when(total_tokens(prefix_tokens) <= budget, F.size(prefix_tokens) - 1)
        .otherwise(max_chars)
        .cast("long")
    )


class PrefixCounter:
    """Counts prefix tokens by dynamic programming. States are cached in a trie, so common prefixes are reused."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        # Intern the tokens so that all states share a single copy of each string.
        self._tokens = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._states: dict[int, tuple[int, int, str]] = {}
        self._may_follow = lru_cache(_MAX_CACHE_SIZE)(self._is_encoded_as)

    def steps(self, words: list[str]) -> Iterator[bytes]:
        """Yield the per-character token count deltas of each word as packed integers."""
        for word in words:
            counts = self.counts(word)
            yield array("i", map(sub, counts[1:], counts)).tobytes()

    def counts(self, text: str) -> list[int]:
        """Return the token count of ``text[:k]`` for each ``k`` from 0 to ``len(text)``."""
        counts, start = [0], 0
        for match in self._special.finditer(text):
            # An incomplete special token is tokenized as ordinary text.
            self._extend(counts, text[start : match.end() - 1])
            counts.append(counts[match.start()] + 1)
            start = match.end()
        self._extend(counts, text[start:])
        return counts

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the running counts for ``text``, splitting each of its prefixes as the pre-tokenizer would."""
        prev_piece = ""
        prev_base_count = 0
        base_count = counts[-1]
        for piece, (start, end) in self._split(text):
            first_index, counts_by_byte = len(counts), self._piece_counts(
                piece, base_count
            )
            if len(piece) == end - start:
                counts += counts_by_byte
            else:
                counts += [
                    counts_by_byte[n_bytes - 1]
                    for n_bytes in accumulate(len(c.encode()) for c in text[start:end])
                ]
            if piece in _LONG_CONTRACTIONS:
                counts[first_index + 1] = base_count + 2
            elif start and _TWO_SPACES_PATTERN.match(text, start - 1):
                # The last character of a whitespace run is split off only when non-whitespace follows.
                counts[first_index] = self._piece_counts(
                    prev_piece + piece[: len(text[start].encode())], prev_base_count
                )[-1]
            prev_piece = piece
            prev_base_count = base_count
            base_count = counts_by_byte[-1]

    def _piece_counts(self, piece: str, base_count: int) -> list[int]:
        """Return ``base_count`` plus the token count of each non-empty prefix of ``piece`` (one character per byte)."""
        if len(self._states) > _MAX_CACHE_SIZE:
            self._states.clear()
        states, state = self._states, (0, 0, "")
        path = [state]
        for byte in piece:
            edge = state[0] + ord(byte)
            state = states.get(edge)
            if state is None:
                last_token = self._last_token(piece, path)
                state = states[edge] = (
                    (len(states) + 1) << 9,
                    path[-len(last_token)][1] + 1,
                    last_token,
                )
            path.append(state)
        return [base_count + state[1] for state in path[1:]]

    def _last_token(self, piece: str, path: list[tuple[int, int, str]]) -> str:
        """Return the last token of ``piece[:len(path)]``, given (trie node, count, last token) per shorter prefix."""
        end = len(path)
        extended_token = self._tokens.get(path[-1][2] + piece[end - 1])
        if extended_token and self._may_follow(
            path[-len(extended_token)][2], extended_token
        ):
            return extended_token
        for start in range(end - 1, -1, -1):
            token = self._tokens.get(piece[start:end])
            if token and self._may_follow(path[start][2], token):
                return token
        raise ValueError(f"the vocabulary cannot spell {piece[:end]!r}")

    def _is_encoded_as(self, left: str, right: str) -> bool:
        return [token.value for token in self._merge(left + right)] == (
            [left, right] if left else [right]
        )


def _require_byte_level_bpe(definition: str) -> None:
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_bpe = model.get("type") == "BPE" and not (
        model.get("dropout") or model.get("ignore_merges")
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not (is_plain_bpe and is_byte_level)
    ):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer without a normalizer or a prefix space"
        )
