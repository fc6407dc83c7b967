"""Words of a text as lower-case UTF-8 bytes."""

from __future__ import annotations

import re

#: ASCII digits and letters and every character beyond ASCII belong to words.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z in lower case; none for a missing text."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []
