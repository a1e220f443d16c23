"""Encode full texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripstrata.llm.batches import (
    as_binary,
    lengths_to_offsets,
    spans,
    split_words,
    utf8_bytes,
)

# The dtype of every binary `ids` column. Decode a value with `numpy.frombuffer(ids, ID_TYPE)`.
ID_TYPE = np.dtype("<u4")
# The word cache is scanned once per batch, so avoid small batches.
ENCODER_BATCH_BYTES = 4 * 2**20
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 64
# Delimits words that are encoded in a single call.
_SEPARATOR = "\x01"
# Used to detect how a tokenizer handles whitespace, case and punctuation.
_PROBE_TEXT = f" It's  One, two. Three\t4\r\n\n5 6\x0b{_SEPARATOR}\x0cend of the line. "


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. It is shipped to the tasks, so only the submitting machine needs the file."""
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Encode texts like `Tokenizer.encode(text, add_special_tokens=False)` and append `end_id`. Create one per task.

    If the tokenizer discards whitespace, words can be encoded independently. Each distinct word is then
    encoded once and cached, which is several times faster. If it is also case-insensitive and splits on
    punctuation, "Word," is encoded as the two words "word" and ",". Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._separator, probe_ids, *probe_word_ids = self._lists(
            [_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self._drops_spacing = len(self._separator) == 1 and probe_ids == list(
            chain.from_iterable(probe_word_ids)
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._ignores_sentence_style = all(
            re.fullmatch(r"[<\[]\S*[>\]]", token) for token in added_tokens
        ) and (
            self._lists(
                _normalize_case_and_punctuation(pa.array([_PROBE_TEXT])).to_pylist()
            )
            == [probe_ids]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, offsets = (
            self._by_word(texts)
            if self._drops_spacing
            else self._each(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(
            _normalize_case_and_punctuation(texts)
            if self._ignores_sentence_style
            else texts
        )
        cache_indices = self._remember(words.vocabulary.cast(pa.string()))
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[words.codes]
        return (
            self._ids[spans(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and caching any misses."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        # Build the hash table from this batch's words rather than the larger cache to keep it small.
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, offsets = self._together(new_words.to_pylist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.string()),
            np.empty(0, ID_TYPE),
            lengths_to_offsets([]),
        )

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in delimited chunks to reduce calls. Fall back to `_each` if a word yields the separator id."""
        delimiter = f" {_SEPARATOR} "
        chunks = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, _ = self._each([delimiter.join(chunk) + delimiter for chunk in chunks])
        separator_positions = np.flatnonzero(ids == self._separator[0])
        if len(separator_positions) != len(words):
            return self._each(words)
        return np.delete(ids, separator_positions), np.append(
            0, separator_positions - np.arange(len(separator_positions))
        )

    def _each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = self._lists(texts)
        return np.fromiter(
            chain.from_iterable(ids_per_text), ID_TYPE
        ), lengths_to_offsets([len(ids) for ids in ids_per_text])

    def _lists(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _normalize_case_and_punctuation(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z after whitespace, and insert a space before a comma or period between a-z and whitespace."""
    data, offsets = utf8_bytes(texts)
    data = data.copy()
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    # Skip whitespace at text boundaries, where neighbouring bytes may belong to another text.
    spaces = spaces[~np.isin(spaces, offsets[:, None] + np.arange(-1, 2))]
    next_bytes = data[spaces + 1]
    prev_bytes = data[spaces - 1]
    data[spaces[(next_bytes >= ord("A")) & (next_bytes <= ord("Z"))] + 1] += ord(
        "a"
    ) - ord("A")
    punctuation = spaces[(prev_bytes == ord(",")) | (prev_bytes == ord("."))] - 1
    punctuation = punctuation[
        (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
    ]
    return as_binary(
        np.insert(data, punctuation, ord(" ")),
        offsets + np.searchsorted(punctuation, offsets),
    ).view(pa.string())
