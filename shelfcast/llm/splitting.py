"""Pre-tokenization: splitting text into pieces whose boundaries no token may cross."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex
from tokenizers import Regex, normalizers

_NONCHARACTER = "￿"


@cache
def _find_newer_unicode_characters() -> str:
    """Return the letters and numbers known to ``regex`` but not to the tokenizer libraries' older Unicode version."""
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    alphanumerics = regex.sub(r"[^\p{L}\p{N}]+", "", all_characters)
    return normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(alphanumerics)


class PreTokenizer:
    """Regex pre-tokenizer that treats newer Unicode letters as unassigned, to match the tokenizer libraries."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._recent = frozenset(_find_newer_unicode_characters())

    def pieces(self, text: str) -> list[str]:
        if not self._pattern.groups and (
            text.isascii() or self._recent.isdisjoint(text)
        ):
            return self._pattern.findall(text)
        masked = "".join(
            _NONCHARACTER if character in self._recent else character
            for character in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]
