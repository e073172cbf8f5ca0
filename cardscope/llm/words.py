"""Words of a text: runs of ASCII letters and digits and of any non-ASCII characters, lower-cased A-Z."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII characters that are no part of a word, for a class of Spark's regular expressions.  Java looks
#: single characters up in a table, but tries ranges one by one, which takes ten times as long.
BREAKS = "".join(f"\\x{c:02x}" for c in range(0x80) if not chr(c).isalnum())
#: The same words as a pattern, before lower-casing.
WORD = f"[^{BREAKS}]+"

_KEPT = (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
#: Lower-cases A-Z and turns every other byte that is no part of a word into a space.
WORD_BYTES = bytes(b if (b := bytes([c]).lower()[0]) in _KEPT else 0x20 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; NULL has none."""
    return (text or b"").translate(WORD_BYTES).split()


def lower_ascii(text: str) -> Column:
    """A text column with only A-Z lower-cased."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
