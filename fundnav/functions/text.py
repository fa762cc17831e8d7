"""Text cleaning for names and categories. Trimming removes only plain spaces; tabs are preserved."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def nullify(text: Column, placeholders: list[str]) -> Column:
    """Replace placeholder values with null."""
    return F.when(~text.isin(placeholders), text)


def standardise(
    text: Column, replacements: dict[str, str], ignore_case: bool
) -> Column:
    """Map known spelling variants to their canonical form, leaving other values unchanged."""
    for variant, canonical in replacements.items():
        matches = (
            text.rlike(rf"(?i)\A\Q{variant}\E\z") if ignore_case else text == variant
        )
        text = F.when(matches, canonical).otherwise(text)
    return text


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z, so that matching is locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_name(name: Column | str) -> Column:
    """Trim a name, collapse repeated spaces and lowercase its ASCII letters."""
    return lower_ascii(F.regexp_replace(F.trim(name), " +", " "))
