"""Name normalization for matching spelling variants."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def squeeze(name: Column | str) -> Column:
    """Lowercase A-Z and remove ASCII spaces, leaving all other characters unchanged."""
    return F.translate(name, string.ascii_uppercase + " ", string.ascii_lowercase)


def plain_words(name: Column | str) -> Column:
    """Tokenize the name into lowercase words without accents or punctuation. Null yields an empty array."""
    normalized = F.translate(
        F.lower(F.coalesce(name, F.lit(""))), _ACCENTED, _UNACCENTED
    )
    return F.regexp_extract_all(
        F.regexp_replace(normalized, r"\p{M}+", ""), F.lit(r"([\p{L}\p{N}]+)")
    )
