"""Department and job labels compare ignoring case and accents, and nothing else.

``Sales`` and ``SALES`` are one label, as are ``Ingeniería`` and ``INGENIERIA``.
Spaces, digits and look-alike signs count: ``Support`` and ``Support `` stay apart,
and so do ``Level 2`` and ``Level ²``. A merged group shows its smallest member
spelling in code-point order.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


# Accents as characters of their own, and the scripts whose letters can have one built in: Latin, Greek and Cyrillic.
ACCENTS = r"[\u0300-\u036F]+"
_SCRIPTS = range(0x80, 0x2000)


@cache
def _unaccented() -> tuple[str, str]:
    """All small letters with a built-in accent, and the letters below the accents."""
    pairs = {"ς": "σ"}  # the form that a sigma takes at the end of a word
    for letter in map(chr, _SCRIPTS):
        below, *accents = unicodedata.normalize("NFD", letter)
        if accents and letter.islower() and all("\u0300" <= a <= "\u036f" for a in accents):
            pairs[letter] = below
    return "".join(pairs), "".join(pairs.values())


def label_key(label: Column | str) -> Column:
    """Grouping key under which equivalent labels merge."""
    c = F.col(label) if isinstance(label, str) else label
    return F.regexp_replace(F.translate(F.lower(c), *_unaccented()), ACCENTS, "")


def shown_label(label: Column | str) -> Column:
    """Aggregate giving the spelling a merged group displays."""
    c = F.col(label) if isinstance(label, str) else label
    return F.min(c)
