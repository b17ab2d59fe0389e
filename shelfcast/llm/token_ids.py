"""Encode text with a ``tokenizers`` definition into token IDs packed as little-endian uint32 values."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.arguments import BadArgument
from shelfcast.llm.arrays import to_list_array
from shelfcast.llm.words import TokenizedTexts

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Larger chunks have a lower proportion of distinct words, so they need fewer lookups per word.
ENCODING_CHUNK_BYTES = 2 << 20

_REMEMBERED_BYTES = 36 << 20
_WORDS_PER_CALL = 256
_PROBE_TEXT = " Two  WORDS,\nand\tthree Unpronounceablest déjà-vus. "
# Suffixes that may follow a word's last letter and are encoded separately from the word.
_PUNCTUATION_SUFFIXES = (b"", b".", b",")


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache:
    """Cache of packed token IDs for recently encoded words. Arrow storage uses a quarter of the memory of a dict."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]) -> None:
        self._encode = encode
        self._batches: list[pa.RecordBatch] = []

    def ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.cast(pa.binary())
        cached = pa.Table.from_batches(
            self._batches, pa.schema({"word": pa.binary(), "ids": pa.binary()})
        )
        word_indices = pc.index_in(cached["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = pa.array(
            self._encode(new_words.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )

        if len(misses):
            self._batches.append(pa.record_batch([new_words, new_ids], cached.schema))
        # The first batch holds the most frequent words, so evict it last.
        while sum(batch.nbytes for batch in self._batches) > _REMEMBERED_BYTES:
            del self._batches[min(1, len(self._batches) - 1)]
        ids = pa.concat_arrays(
            [*cached["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses])))


class TextEncoder:
    """Encodes whole texts, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return [
            pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
            for text in decoded
        ]


class CachedWordEncoder(TextEncoder):
    """Produces the same IDs as :class:`TextEncoder` using a size-bounded word cache.

    The tokenizer must encode each word independently, ignore case, drop whitespace, and split letters from punctuation.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._memory = WordCache(self._encode_words)
        self._mark_ids = pa.array(
            self._encode_words(list(_PUNCTUATION_SUFFIXES)), pa.binary()
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added_tokens]
        probe = pa.array([_PROBE_TEXT])
        if self.encode(probe) != super().encode(probe):
            raise BadArgument(
                "this tokenizer depends on case or white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(texts, lower=True)
        data = np.frombuffer(words.data, np.uint8)
        last_bytes = data[words.ends - 1]
        follows_letter = data[words.ends - 2] - np.uint8(ord("a")) < 26
        suffix_indices = np.select(
            [
                follows_letter & (last_bytes == ord(suffix))
                for suffix in _PUNCTUATION_SUFFIXES[1:]
            ],
            range(1, len(_PUNCTUATION_SUFFIXES)),
        )
        stripped_words = (
            replace(words, ends=words.ends - (suffix_indices > 0))
            .strings()
            .dictionary_encode()
        )

        ids = pa.concat_arrays(
            [self._mark_ids, self._memory.ids_of(stripped_words.dictionary)]
        )
        ordered_ids = ids.take(
            np.column_stack(
                [
                    stripped_words.indices.to_numpy() + len(_PUNCTUATION_SUFFIXES),
                    suffix_indices,
                ]
            ).ravel()
        )
        encoded = pc.binary_join(
            to_list_array(ordered_ids, 2 * words.offsets), b""
        ).to_pylist()
        # Special tokens are matched before lowercasing, so texts that may contain one fall back to whole-text encoding.
        for row, (start, stop) in enumerate(pairwise(words.text_starts)):
            if any(words.data.find(token, start, stop) >= 0 for token in self._special):
                encoded[row : row + 1] = super().encode(texts[row : row + 1])
        return encoded

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each word. Words containing only a-z skip normalization and pre-tokenization, which they don't need."""
        tokenize = self._tokenizer.model.tokenize
        non_alpha_words = [word for word in words if not word.isalpha()]
        batches = (
            non_alpha_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(non_alpha_words), _WORDS_PER_CALL)
        )
        non_alpha_ids = chain.from_iterable(map(self._normalise_and_encode, batches))
        return [
            (
                pack_ids([token.id for token in tokenize(word.decode())])
                if word.isalpha()
                else next(non_alpha_ids)
            )
            for word in words
        ]

    def _normalise_and_encode(self, words: list[bytes]) -> list[bytes]:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        ids = pack_ids(encoding.ids)
        byte_offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)) * ID_BYTES
        ).tolist()
        return [ids[start:stop] for start, stop in pairwise(byte_offsets)]


@lru_cache(maxsize=1)
def text_encoder(definition: str, word_by_word: bool) -> TextEncoder:
    """Return one encoder per worker process, so that its cache is shared across that worker's tasks."""
    return CachedWordEncoder(definition) if word_by_word else TextEncoder(definition)
