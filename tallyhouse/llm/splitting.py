"""Split texts by a pattern as ``tiktoken`` does, even if the ``regex`` module supports a newer Unicode version.

``tiktoken`` does not recognize letters newer than its Unicode tables, so it splits words at them. During matching,
such characters are replaced with a placeholder that is unassigned in every Unicode version.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import regex

UNASSIGNED_PLACEHOLDER = "\uffff"
_ASSIGNED = r"[^\p{Cn}\p{Co}]"


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Return the characters assigned in ``regex`` but not in the installed ``tiktoken``. Only called on the driver."""
    import tiktoken

    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    # With no merges, encoding just returns the bytes of the pattern's matches.
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "assigned", pat_str=_ASSIGNED, mergeable_ranks=single_bytes, special_tokens={}
    )
    tiktoken_chars = bytes(matcher.encode_ordinary(all_chars)).decode()
    return "".join(
        sorted(set(regex.findall(_ASSIGNED, all_chars)).difference(tiktoken_chars))
    )


def split_texts(texts: list[str], pattern: str, newer: str) -> list[list[str]]:
    """Return the matches of ``pattern`` in each text, treating the ``newer`` characters as unassigned."""
    prefilter, translation_table = _build_placeholder_mapping(newer)
    compiled = regex.compile(pattern)
    return [
        (
            [
                text[match.start() : match.end()]
                for match in compiled.finditer(
                    text.translate(translation_table), concurrent=False
                )
            ]
            if prefilter.search(text)
            else compiled.findall(text, concurrent=False)
        )
        for text in texts
    ]


@lru_cache(maxsize=1)
def _build_placeholder_mapping(newer: str) -> tuple[re.Pattern, dict[int, str]]:
    """Return a pre-filter pattern and a placeholder translation table for the ``newer`` characters.

    A character class matches fastest when it has a single range beyond the Basic Multilingual Plane (BMP).
    """
    bmp_chars = "".join(
        character for character in newer if character < UNASSIGNED_PLACEHOLDER
    )
    return re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]"), dict.fromkeys(
        map(ord, newer), UNASSIGNED_PLACEHOLDER
    )
