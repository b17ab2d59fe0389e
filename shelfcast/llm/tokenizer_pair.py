"""Encode the same texts with two tokenizers: A, a byte-level BPE, and B, a SentencePiece model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.arguments import BadArgument
from shelfcast.llm.arrays import to_list_array, counts_to_offsets
from shelfcast.llm.token_ids import ID_BYTES, ID_TYPE, WordCache
from shelfcast.llm.words import TokenizedTexts

# A byte-level vocabulary maps these bytes to their Latin-1 characters, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CODEPOINT_TO_BYTE = {
    0x100 + rank: byte for rank, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# In UTF-8, every whitespace character starts with a byte <= 0x20 or with one of these lead bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)

# A word's IDs from both tokenizers are cached in one byte string; this bit flags the IDs from tokenizer B.
_TOKENIZER_B_FLAG = np.uint32(1 << 31)
_WORDS_PER_CALL = 256
_PROBE_TEXT = "  Two  WORDS, \n and\tthree of the 12 345 déjà vus.\n\n It 's  "


@dataclass(frozen=True)
class Tokens:
    """Concatenated token ``ids`` of a batch of texts, with their ``sizes`` in bytes. Text ``t`` starts at ``offsets[t]``."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


class PairEncoder:
    """Encodes each text with both tokenizers. Each token sequence decodes to a leading space followed by the text.

    With ``word_by_word``, IDs come from a size-bounded word cache. This requires tokenizers that always start a new
    token at a single space before a word, as the GPT-2 and Llama families do.
    """

    def __init__(self, a_definition: str, b_model: bytes, word_by_word: bool) -> None:
        self._a = Tokenizer.from_str(a_definition)
        self._b = SentencePieceProcessor(model_proto=b_model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._spellings = (
            pa.array(map(self._a_bytes, range(self._a.get_vocab_size())), pa.binary()),
            pa.array(map(self._b_bytes, range(self._b.vocab_size())), pa.binary()),
        )
        self._memory = WordCache(self._packed_ids) if word_by_word else None
        if word_by_word and _encode_probe_text(
            self._packed_ids_by_word
        ) != _encode_probe_text(self._packed_ids):
            raise BadArgument(
                "these tokenizers look across spaces, so they cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the A and B tokens. A text that is empty or fails to round-trip in either tokenizer gets none in both."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        packed = (
            self._packed_ids_by_word(raw_texts)
            if self._memory
            else self._packed_ids(raw_texts)
        )
        combined_ids = np.frombuffer(b"".join(packed), ID_TYPE)
        text_starts = counts_to_offsets([len(ids) // ID_BYTES for ids in packed])

        expected = pa.array([b" " + text for text in raw_texts], pa.binary())
        encodings = []
        is_lossless = np.array(list(map(bool, raw_texts)), np.bool_)
        for token_bytes, tokenizer_mask in zip(
            self._spellings,
            (combined_ids < _TOKENIZER_B_FLAG, combined_ids >= _TOKENIZER_B_FLAG),
            strict=True,
        ):
            positions = np.flatnonzero(tokenizer_mask)
            ids, offsets = (combined_ids[positions] & ~_TOKENIZER_B_FLAG).astype(
                np.int64
            ), np.searchsorted(positions, text_starts)
            decoded = pc.binary_join(to_list_array(token_bytes.take(ids), offsets), b"")
            is_lossless &= pc.equal(decoded, expected).to_numpy(zero_copy_only=False)
            encodings.append(
                (ids, np.diff(offsets), pc.binary_length(token_bytes).to_numpy())
            )

        def filter_lossless(
            ids: np.ndarray, counts: np.ndarray, size_by_id: np.ndarray
        ) -> Tokens:
            valid_ids = ids[np.repeat(is_lossless, counts)]
            return Tokens(
                valid_ids,
                size_by_id[valid_ids],
                counts_to_offsets(counts * is_lossless),
            )

        return filter_lossless(*encodings[0]), filter_lossless(*encodings[1])

    def _a_bytes(self, token_id: int) -> bytes:
        return (
            (self._a.id_to_token(token_id) or "")
            .translate(_CODEPOINT_TO_BYTE)
            .encode("latin-1", errors="replace")
        )

    def _b_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )

    def _packed_ids(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's A IDs followed by its flagged B IDs. Tokenizer B adds the leading space itself."""
        packed = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            decoded = [
                text.decode(errors="replace")
                for text in texts[start : start + _WORDS_PER_CALL]
            ]
            a_encoding = self._a.encode(
                [" " + text for text in decoded],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            b_encoding = self._b.encode(decoded, num_threads=1)
            a_ids = _split_packed_ids(
                np.array(a_encoding.ids, ID_TYPE),
                np.searchsorted(a_encoding.word_ids, np.arange(len(decoded) + 1)),
            )
            b_ids = _split_packed_ids(
                np.fromiter(chain.from_iterable(b_encoding), ID_TYPE)
                | _TOKENIZER_B_FLAG,
                counts_to_offsets(list(map(len, b_encoding))),
            )
            packed += map(bytes.__add__, a_ids, b_ids)
        return packed

    def _packed_ids_by_word(self, texts: list[bytes]) -> list[bytes]:
        words = _split_at_single_spaces(texts)
        dict_encoded = words.strings().dictionary_encode()
        ordered_ids = self._memory.ids_of(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            to_list_array(ordered_ids, words.offsets), b""
        ).to_pylist()


def _encode_probe_text(encode: Callable[[list[bytes]], list[bytes]]) -> list[int]:
    """Encode a probe text with varied whitespace and return all A IDs followed by all B IDs."""
    return sorted(
        np.frombuffer(encode([_PROBE_TEXT.encode()])[0], ID_TYPE).tolist(),
        key=lambda token_id: token_id >= _TOKENIZER_B_FLAG,
    )


def _split_packed_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    data = ids.tobytes()
    return [data[start:stop] for start, stop in pairwise((offsets * ID_BYTES).tolist())]


def _split_at_single_spaces(texts: list[bytes]) -> TokenizedTexts:
    """Split at each space not preceded by a space or followed by whitespace. Every text yields at least one word."""
    data = b" ".join([b"", *texts, b" "])
    byte_values = np.frombuffer(data, np.uint8)
    text_starts = counts_to_offsets([len(text) + 1 for text in texts])
    is_boundary = byte_values == ord(" ")
    is_boundary[1:-1] &= (byte_values[:-2] != ord(" ")) & _IS_WORD_START_BYTE[
        byte_values[2:]
    ]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary[:-1])
    return TokenizedTexts(
        data,
        boundaries[:-1] + 1,
        boundaries[1:],
        np.searchsorted(boundaries, text_starts),
        text_starts + 1,
    )


@lru_cache(maxsize=1)
def pair_encoder(a_definition: str, b_model: bytes, word_by_word: bool) -> PairEncoder:
    """Return one encoder per worker process, so that its cache is shared across that worker's tasks."""
    return PairEncoder(a_definition, b_model, word_by_word)
