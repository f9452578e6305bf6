"""Product-name expressions.

Cleaning unifies spellings such as ``coffee-large``, ``coffee_large`` and
``coffee large``: every maximal run of characters other than ASCII letters,
digits and space becomes one space. Case and existing spaces are kept and
nothing is trimmed, so cleaning never lengthens a name and is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a clean name may hold: ASCII letters, digits and the space.
NAME_RUN_TO_REPLACE = "[^a-zA-Z0-9 ]+"
# A whole name made only of those characters; \A and \z so that a trailing
# line break does not count as clean.
CLEAN_NAME = r"\A[a-zA-Z0-9 ]+\z"

# Full-width forms U+FF01..U+FF5E are the ASCII characters U+0021..U+007E
# shifted by 0xFEE0; the translation table is generated from that rule.
_FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
_ASCII = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F))


def clean_name(name: Column) -> Column:
    """Replace each run of non [a-zA-Z0-9 ] characters with one space; null stays null."""
    return F.regexp_replace(name, NAME_RUN_TO_REPLACE, " ")


def name_is_clean(name: Column) -> Column:
    """True when the name is non-empty and only ASCII letters, digits and spaces."""
    return name.rlike(CLEAN_NAME)


def norm_name(name: Column) -> Column:
    """Cleaned name, lower-cased, spaces collapsed and trimmed; empty becomes null.

    Used to link spellings of one product regardless of case and spacing.
    """
    squeezed = F.trim(F.regexp_replace(F.lower(clean_name(name)), " +", " "))
    return F.when(squeezed != "", squeezed)


def fold_fullwidth(name: Column) -> Column:
    """Map full-width letters, digits and symbols to their ASCII forms."""
    return F.translate(name, _FULLWIDTH, _ASCII)
