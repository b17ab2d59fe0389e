"""Byte-level byte-pair encoding and decoding of documents. Neither needs a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument
from shelfcast.llm.arrays import to_list_array, counts_to_offsets, concat_ranges
from shelfcast.llm.splitting import PreTokenizer
from shelfcast.llm.tasks import Columns, select_id_and_text, map_texts
from shelfcast.llm.token_ids import ENCODING_CHUNK_BYTES, ID_BYTES, ID_TYPE, WordCache
from shelfcast.llm.transducer import Transducer
from shelfcast.llm.utf8 import Utf8StreamDecoder

# How GPT-2 and its relatives split a text into pieces, which no token may cross.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_PER_STEP = 4096
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class BytePairs:
    """A vocabulary: the lines of a rank file (a token in Base64, a space, its rank) and a split pattern.

    Ids travel as a binary column of little-endian unsigned 32-bit integers. Every row gives one row, also
    if its ``doc_id`` is null or repeated. A null text or null ids count as empty; any length is read whole.
    Other columns are ignored, and an empty table gives an empty result.
    """

    rank_lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> BytePairs:
        """Only the submitting machine needs the file."""
        vocabulary = cls(Path(rank_file).read_bytes(), pattern)
        if sum(len(token) == 1 for token in vocabulary.ranks()) < 256:
            raise BadArgument(f"{rank_file} does not have a token for every byte")
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        fields = self.rank_lines.split()
        return dict(
            zip(
                map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True
            )
        )

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """``doc_id``, ``n_tokens`` and ``ids`` of each ``text``; with ``round_trip`` also ``decoded`` from these."""

        def work(chunk: pa.RecordBatch) -> Columns:
            codec = codec_of(self)
            encoded = codec.encode_all(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": [len(ids) // ID_BYTES for ids in encoded],
                "ids": encoded,
            }
            return (
                {**columns, "decoded": list(map(codec.decode, encoded))}
                if round_trip
                else columns
            )

        schema = "doc_id BIGINT, n_tokens BIGINT, ids BINARY" + (
            ", decoded STRING" if round_trip else ""
        )
        return map_texts(
            select_id_and_text(docs), work, schema, chunk_bytes=ENCODING_CHUNK_BYTES
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """``doc_id`` and the ``text`` of its ``ids``. Unknown ids and ill-formed UTF-8 become U+FFFD."""

        def work(chunk: pa.RecordBatch) -> Columns:
            return {
                "doc_id": chunk["doc_id"],
                "text": list(map(codec_of(self).decode, chunk["ids"].to_pylist())),
            }

        rows = encoded.select(
            F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
        )
        return map_texts(rows, work, "doc_id BIGINT, text STRING", text="ids")


class BpeCodec:
    """A vocabulary compiled for use inside a task."""

    def __init__(self, vocabulary: BytePairs) -> None:
        ranks = vocabulary.ranks()
        self._transducer = Transducer(ranks)
        self._split = PreTokenizer(vocabulary.pattern).pieces
        self._splits_at_spaces = vocabulary.pattern == SPLIT_PATTERN
        self._memory = WordCache(self._encode_each)
        by_id = {rank: token for token, rank in ranks.items()}
        tokens = [
            by_id.get(token_id, _REPLACEMENT_CHAR_BYTES)
            for token_id in range(max(by_id) + 2)
        ]
        self._lengths = np.array([len(token) for token in tokens])
        self._starts = counts_to_offsets(self._lengths)[:-1]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, text: str) -> bytes:
        return b"".join(
            [self._transducer.encode(piece.encode()) for piece in self._split(text)]
        )

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The same for a chunk of texts. Under the usual pattern, a word that was seen lately is not encoded again."""
        raw = texts.cast(pa.large_binary()).to_pylist()
        if not self._splits_at_spaces:
            return self._encode_each(raw)
        stretches, offsets = _split_into_segments(raw)
        coded = stretches.dictionary_encode()
        ids = self._memory.ids_of(coded.dictionary).take(coded.indices)
        return pc.binary_join(to_list_array(ids, offsets), b"").to_pylist()

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        return [self.encode(text.decode(errors="replace")) for text in texts]

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, ID_TYPE)
        return "".join(
            self.decode_stream(
                ids[at : at + _IDS_PER_STEP] for at in range(0, len(ids), _IDS_PER_STEP)
            )
        )

    def decode_stream(self, arriving: Iterable[Sequence[int]]) -> Iterator[str]:
        """For each group of ids, the characters that it completes."""
        stream = Utf8StreamDecoder()
        for ids in arriving:
            positions = concat_ranges(
                self._starts.take(ids, mode="clip"),
                self._lengths.take(ids, mode="clip"),
            )
            yield stream.feed(self._bytes[positions].tobytes())
        yield stream.close()


def _split_into_segments(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The texts cut where a match of ``SPLIT_PATTERN`` is sure to end, and the number of each one's first stretch.

    That is after a to z before a full stop, comma, space or line break, and before the last two also after
    any other visible ASCII character or a two-byte character beyond the no-break space.
    """
    joined = b"".join(texts)
    padded = np.frombuffer(b"  " + joined + b" ", np.uint8)
    lead = padded[:-2]
    before = padded[1:-1]
    at = padded[2:]
    is_visible = ((before > 0x20) & (before < 0x7F)) | (
        (lead >= 0xC3) & (lead < 0xE0) & (before >= 0x80)
    )
    is_cut = is_visible & ((at == ord(" ")) | (at == ord("\n")))
    is_cut |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((at == ord(".")) | (at == ord(",")))
    )
    text_starts = counts_to_offsets([len(text) for text in texts])
    is_cut[text_starts] = True
    cuts = np.flatnonzero(is_cut)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(joined)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, buffers
    ), np.searchsorted(cuts, text_starts)


@lru_cache(maxsize=1)
def codec_of(vocabulary: BytePairs) -> BpeCodec:
    """One codec per worker process, so that the states it has built serve all of that worker's tasks."""
    return BpeCodec(vocabulary)
