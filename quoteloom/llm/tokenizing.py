"""Token ids for blocks of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quoteloom.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges
from quoteloom.llm.words import (
    NON_SPACE,
    PUNCTUATION,
    hash_spans,
    leading_bytes,
    locate_words,
)

# The cache takes 24 bytes a slot and 4 bytes an id: 80 MB in all.
CACHE_SLOTS = 1 << 21
CACHED_IDS = 1 << 23

_WORDS_PER_CALL = 512
_SEPARATOR = b" ^ "
_PROBE_TEXT = " One  TWO,\tthree's\n4\r\né!?\x0b\x0c(five) dogs' "


def _pretokenize(texts: pa.Array) -> tuple[bytes, RaggedArray, np.ndarray]:
    """Like ``locate_words``, but punctuation after a letter starts a word, so that more recur."""
    buffer, starts, sizes = locate_words(texts, NON_SPACE)
    letter = np.frombuffer(buffer, np.uint8) - ord("a") < 26
    punctuation = np.frombuffer(buffer.translate(PUNCTUATION), np.uint8) != ord(" ")
    cuts = np.flatnonzero(letter[:-1] & punctuation[1:]) + 1
    firsts = np.sort(np.append(starts.values, cuts))
    ends = np.sort(np.append(starts.values + sizes, cuts))
    bounds = firsts.searchsorted(np.append(starts.values, len(buffer))[starts.bounds])
    return buffer, RaggedArray(firsts, bounds), ends - firsts


class Encoder:
    """Gives the ids of ``Tokenizer.encode`` without special tokens added, and without truncation.

    Many tokenizers ignore case and white space, and encode words and punctuation apart. If a probe
    shows that, each word is encoded once and then found in a cache, which is ten times faster. A
    word is known there by its first eight bytes and a 64-bit hash of all of them.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, and further threads would only hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._whole([_SEPARATOR.decode()]).values
        # An added token is matched as it stands, and a capital may compose with a mark otherwise.
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._delicate = "|".join(
            [r"[A-Z]\pM", *(rf"(?i:\Q{token.content}\E)" for token in added)]
        )
        self._forget()
        by_word = self._by_word(pa.array([_PROBE_TEXT]))
        whole = self._whole([_PROBE_TEXT])
        self._words_are_independent = np.array_equal(by_word.values, whole.values)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._words_are_independent:
            return list(self._whole(texts.to_pylist()))
        rows = list(self._by_word(texts))
        for row in np.flatnonzero(pc.match_substring_regex(texts, self._delicate)):
            rows[row] = self._whole([texts[row].as_py()]).values
        return rows

    def _whole(self, texts: Sequence[str]) -> RaggedArray:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        rows = [np.array(encoding.ids, np.uint32) for encoding in encoded]
        return RaggedArray(
            np.concatenate(rows), sizes_to_bounds([len(row) for row in rows])
        )

    def _joined(self, words: Sequence[bytes]) -> RaggedArray:
        """Encode words as one text, unless the separator cannot be told from them."""
        ids = self._whole([_SEPARATOR.join([*words, b""]).decode()]).values
        ends = np.flatnonzero(np.isin(ids, self._separator, kind="sort"))
        if len(ends) != len(words):
            return self._whole([word.decode() for word in words])
        return RaggedArray(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _bare(self, words: Sequence[bytes]) -> RaggedArray:
        """Encode words of a-z alone, which need no normalizing or splitting."""
        rows = [*map(self._tokenizer.model.tokenize, map(bytes.decode, words))]
        ids = np.array([token.id for row in rows for token in row], np.uint32)
        return RaggedArray(ids, sizes_to_bounds([*map(len, rows)]))

    def _learn(self, words: Sequence[bytes]) -> np.ndarray:
        """Encode words into the pool. Each one's place is its start there and its number of ids."""
        places = np.empty(len(words), np.int64)
        bare = np.array([*map(bytes.isalpha, words)])
        for encode, chosen in ((self._bare, bare), (self._joined, ~bare)):
            if chosen.any():
                calls = batched(compress(words, chosen.tolist()), _WORDS_PER_CALL)
                places[chosen] = np.concatenate(
                    [self._remember(encode(some)) for some in calls]
                )
        return places

    def _remember(self, ids: RaggedArray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids.values)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used * 5 // 4)
        self._pool[start : self._used] = ids.values
        return (start + ids.bounds[:-1]) << 32 | ids.sizes

    def _by_word(self, texts: pa.Array) -> RaggedArray:
        if self._used > CACHED_IDS:
            self._forget()
        buffer, starts, sizes = _pretokenize(texts)
        hashes = hash_spans(buffer, starts.values, sizes).view(np.int64)
        heads = leading_bytes(buffer, starts.values, sizes).view(np.int64)
        slots = hashes & (CACHE_SLOTS - 1)
        known_hashes, known_heads, places = self._slots.take(slots, axis=0).T
        if len(
            missed := np.flatnonzero((known_hashes != hashes) | (known_heads != heads))
        ):
            firsts, new = starts.values[missed], {}
            extents = zip(firsts.tolist(), (firsts + sizes[missed]).tolist())
            numbers = [
                new.setdefault(buffer[first:end], len(new)) for first, end in extents
            ]
            places[missed] = self._learn(list(new))[numbers]
            entries = np.column_stack([hashes[missed], heads[missed], places[missed]])
            self._slots[slots[missed]] = entries
        counts = places & 0xFFFFFFFF
        return RaggedArray(
            self._pool[concat_ranges(places >> 32, counts)],
            sizes_to_bounds(counts)[starts.bounds],
        )

    def _forget(self) -> None:
        self._slots = np.zeros((CACHE_SLOTS, 3), np.int64)
        self._pool, self._used = np.empty(CACHED_IDS, np.uint32), 0
