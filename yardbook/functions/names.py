"""Normalisation and fuzzy matching of manually entered names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    concat,
    length,
    lit,
    lower,
    md5,
    overlay,
    regexp_replace,
    sequence,
    transform,
    translate,
    trim,
)

# Maps accented letters in the Unicode Latin blocks to their base letters.
_ACCENT_FOLDING_MAP = {
    letter: decomposed[0]
    for letter in map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
    if letter.islower() and len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}

# Combining diacritical marks, which follow their base letter.
_COMBINING_MARKS_PATTERN = r"[\u0300-\u036f]"

# In shorter words, such as East and West or region codes, a single letter is significant.
_MIN_TYPO_WORD_LENGTH = 5


def normalise_name(name: Column) -> Column:
    """Lowercase a name, strip accents, and collapse punctuation and whitespace to single spaces."""
    accented = "".join(_ACCENT_FOLDING_MAP)
    unaccented = "".join(_ACCENT_FOLDING_MAP.values())
    folded_name = regexp_replace(
        translate(lower(name), accented, unaccented), _COMBINING_MARKS_PATTERN, ""
    )
    return trim(regexp_replace(folded_name, r"[^\p{L}\p{M}\p{N}]+", " "))


def typo_signatures(normalised_name: Column) -> Column:
    """Hash a normalised name and each variant with one letter deleted from a long word.

    Two names share a signature if they differ by one deleted, inserted, substituted or moved
    letter. Digits must match.
    """
    radius = _MIN_TYPO_WORD_LENGTH - 1
    padded = concat(lit(" " * radius), normalised_name)

    def is_in_long_word(pos: Column) -> Column:
        context = padded.substr(pos, lit(2 * radius + 1))
        return context.rlike(rf"\p{{L}}{{{_MIN_TYPO_WORD_LENGTH}}}")

    positions = F.filter(sequence(lit(1), length(normalised_name) + 1), is_in_long_word)
    variants = transform(
        positions, lambda pos: overlay(normalised_name, lit(""), pos, 1)
    )
    return array_distinct(
        transform(array_append(variants, normalised_name), lambda text: md5(text))
    )
