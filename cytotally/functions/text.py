"""String expressions for display names, output slugs and name normalization."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    create_map,
    initcap,
    lit,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

# Immunology abbreviations that are written in uppercase: CD markers and natural killer (NK) cells.
_ABBREVIATION_PATTERN = "^(cd[0-9]*|nk)$"


def display_name(code: Column | str) -> Column:
    """Format any population code for display, e.g. ``cd8_t_cell`` becomes ``CD8 T-Cell``."""
    words = transform(
        split(code, "_"),
        lambda word: when(word.rlike(_ABBREVIATION_PATTERN), upper(word)).otherwise(
            initcap(word)
        ),
    )
    return regexp_replace(array_join(words, " "), r"(?<=\bT) (?=Cell)", "-")


def slugify(code: Column | str) -> Column:
    """Convert a code to a slug for output paths, e.g. ``cd8_t_cell`` becomes ``cd8-t-cell``."""
    return translate(code, "_", "-")


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up `key` in a literal mapping, returning null if it is missing."""
    map_col = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return try_element_at(map_col, key)


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)
