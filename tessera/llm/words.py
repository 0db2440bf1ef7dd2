"""Words of a text without regard to case and punctuation.

ASCII letters are lower-cased; letters, digits and everything beyond ASCII are parts of words, and all
other ASCII characters separate them.  Bytes are replaced one by one, so places in the result are
places in the original.
"""

from __future__ import annotations

import re

_SEPARATORS = re.sub(rb"[0-9A-Za-z]", b"", bytes(range(128)))
_WORD_BYTES = bytes.maketrans(_SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz")


def spaced(text: str | None) -> bytes:
    """The text with lower-case ASCII letters and a space for every byte between words; nothing for null."""
    return (text or "").encode().translate(_WORD_BYTES)
