"""Incremental UTF-8 decoding for chunks that may end mid-character, as tokens often do."""

from __future__ import annotations

_CONTINUATION_BYTES = range(0x80, 0xC0)
# Valid ranges of the continuation bytes that follow each multi-byte lead byte (RFC 3629).
_CONTINUATIONS_BY_LEAD_BYTE = {
    **{lead: (_CONTINUATION_BYTES,) for lead in range(0xC2, 0xE0)},
    **{lead: (_CONTINUATION_BYTES, _CONTINUATION_BYTES) for lead in range(0xE1, 0xF0)},
    **{
        lead: (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES)
        for lead in range(0xF1, 0xF4)
    },
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class Utf8StreamDecoder:
    """Emits each character as soon as its last byte arrives. Invalid bytes are replaced with U+FFFD."""

    def __init__(self) -> None:
        self._unfinished = b""
        self._expected: tuple[range, ...] = ()

    def feed(self, data: bytes) -> str:
        buffer = self._unfinished + data
        if len(data) > 3:
            # An incomplete character has at most three bytes, so earlier bytes cannot affect the state.
            self._unfinished, self._expected = b"", ()
        for byte in data[-3:]:
            self._step(byte)
        return buffer[: len(buffer) - len(self._unfinished)].decode(errors="replace")

    def close(self) -> str:
        """Flush and reset the decoder, returning replacement text for any incomplete trailing character."""
        pending, self._unfinished, self._expected = self._unfinished, b"", ()
        return pending.decode(errors="replace")

    def _step(self, byte: int) -> None:
        if self._expected and byte in self._expected[0]:
            prefix, self._expected = self._unfinished, self._expected[1:]
        else:
            prefix, self._expected = b"", _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
        self._unfinished = prefix + bytes([byte]) if self._expected else b""
