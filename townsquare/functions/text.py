"""Text predicates: brand mentions and key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (controls and the space): what a user-key lookup strips from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

MIN_BRAND_LENGTH = 2


def check_brand(brand: str | None) -> str:
    """Return the brand, or raise ``ValueError`` when it is missing or shorter than two characters."""
    if brand is None or len(brand) < MIN_BRAND_LENGTH:
        raise ValueError(f"brand must have at least {MIN_BRAND_LENGTH} characters, got {brand!r}")
    return brand


def mentions(text: Column, brand: str | Column) -> Column:
    """True when the lower-cased text holds the lower-cased brand as a literal substring.

    No word boundaries and no wildcards: ``%``, ``.`` and ``*`` are ordinary characters.
    A null text never matches (the result is false, not null).
    """
    needle = F.lower(F.lit(brand) if isinstance(brand, str) else brand)
    return F.coalesce(F.lower(text).contains(needle), F.lit(False))


def strip_controls(value: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (what Java's ``String.trim`` removes)."""
    return F.btrim(value, F.lit(CONTROL_AND_SPACE))
