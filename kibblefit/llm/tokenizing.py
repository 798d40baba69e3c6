"""Fast tokenization with a word-level cache, so that each worker encodes a distinct word only once."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kibblefit.llm.batches import EncodedWords, get_bytes_and_offsets, release_memory

_MAX_CACHE_BYTES = 32 * 1024**2
_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "entry": pa.large_binary()})

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_PROBE_TEXT = "It's 12 o'clock.\n\nTwo  spaces,\ta tab \n and\nan é! "


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The definition is shipped with each job, so executors do not need a copy of the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def pretokenize(texts: pa.Array) -> EncodedWords:
    """Split texts losslessly into words, at boundaries that no token crosses.

    Splits occur before ASCII whitespace that follows non-whitespace, between such a newline and a letter,
    and between a letter and a comma or full stop. Only ASCII letters count as letters.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) <= ord("z") - ord("a")
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    multibyte_idx = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80))
    is_boundary[
        multibyte_idx[np.isin(data[multibyte_idx], _UNICODE_SPACE_BYTES)] + 2
    ] = False
    is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class WordCache:
    """Arrow-backed cache of the int32 sequence that ``encode_fn`` returns for each word in a list.

    No entries are added once the cache reaches ``max_bytes``; frequent words tend to be cached early.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Iterable[bytes]],
        max_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._work_out = encode_fn
        self._max_bytes = max_bytes
        self._known = _CACHE_SCHEMA.empty_table()

    def spell(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated int32 encodings of all words, and each text's offset into them."""
        cached_codes = pc.index_in(self._known["word"], value_set=words.distinct)
        hits = cached_codes.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words.distinct)), hits)
        new_words = words.distinct.take(misses)
        new_entries = pa.array(
            self._work_out(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        entries = pa.concat_arrays(
            [*self._known["entry"].filter(cached_codes.is_valid()).chunks, new_entries]
        )
        if len(misses) and self._known.nbytes < self._max_bytes:
            self._known = pa.concat_tables(
                [self._known, pa.table([new_words, new_entries], schema=_CACHE_SCHEMA)]
            )
        data, offsets = get_bytes_and_offsets(
            entries.take(np.argsort(np.append(hits, misses))[words.codes])
        )
        return data.view(np.int32), offsets[words.offsets] // 4


def cache_per_worker(
    spark: SparkSession, factory: Callable[[str], WordCache], definition: str
) -> Callable[[], WordCache]:
    """Return a getter for use in tasks that lazily creates ``factory(definition)`` once per Python worker.

    The cache is stored in the worker's copy of a broadcast variable, so it is reused across tasks and Spark releases
    it with the job. It only affects performance: a new worker produces the same results.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_cache() -> WordCache:
        if "table" not in broadcast.value:
            # A reference cycle may be keeping an earlier job's cache alive.
            gc.collect()
            release_memory()
            broadcast.value["table"] = factory(broadcast.value["definition"])
        return broadcast.value["table"]

    return get_cache


def id_table(definition: str) -> WordCache:
    """Build a token id cache for :func:`pretokenize` output, without added special tokens, truncation or padding.

    Raises ValueError if encoding a probe text word by word gives different ids than encoding it whole.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> Iterable[bytes]:
        for batch_start in range(0, len(words), 256):
            batch = words[batch_start : batch_start + 256]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, np.int32).tobytes()
            offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            yield from (id_bytes[start:end] for start, end in zip(offsets, offsets[1:]))

    cache = WordCache(encode)
    probe = _PROBE_TEXT + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe_ids, _ = cache.spell(pretokenize(pa.array([probe])))
    if probe_ids.tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError("this tokenizer does not encode a text word by word")
    return cache
