"""Text expressions: title case and the readable category label."""

from __future__ import annotations

from functools import cache
from unicodedata import combining, normalize

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of cased letters (lower, upper or title case), or a maximal run
# of anything else.  Title case works run by run.
_CASED_RUNS = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+|[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"

# Text of lower- and upper-case letters separated by spaces only, where
# Spark's initcap already gives the same result.
_LETTERS_AND_SPACES = r"^[\p{IsLowercase}\p{IsUppercase} ]*$"


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every run of cased letters, lower-case the rest.

    Unlike Spark's ``initcap``, which only restarts after a space, a new word
    starts after any character that has no case: ``d'oeste`` becomes
    ``D'Oeste``, ``mogi-guacu`` becomes ``Mogi-Guacu`` and ``4o`` becomes
    ``4O``.  Accents and blanks are kept, and NULL stays NULL.

    The text is split into alternating runs; ``initcap`` of a run of cased
    letters capitalises its first letter and lower-cases the rest, and leaves
    a run without cased letters unchanged.  Text of letters and spaces alone,
    most city names, takes ``initcap`` directly.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(_CASED_RUNS), 0)
    by_runs = F.array_join(F.transform(runs, F.initcap), "")
    return F.when(c.rlike(_LETTERS_AND_SPACES), F.initcap(c)).when(c.isNotNull(), by_runs)


def category_label(english: Column | str, original: Column | str) -> Column:
    """Readable category: English name, else original name, else ``unknown``.

    Underscores become spaces, then the label is title-cased.
    """
    e = F.col(english) if isinstance(english, str) else english
    o = F.col(original) if isinstance(original, str) else original
    raw = F.coalesce(e, o, F.lit("unknown"))
    return title_case(F.translate(raw, "_", " "))


@cache
def _accented() -> tuple[str, str]:
    """Letters with accents and the letters below them, then the accents themselves, which have no counterpart."""
    letters, marks = {}, []
    for c in map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x10000)]):
        if combining(c):
            marks.append(c)
        elif len(base := [x for x in normalize("NFD", c) if not combining(x)]) == 1 and base[0] != c:
            letters[c] = base[0]
    return "".join([*letters, *marks]), "".join(letters.values())


def without_accents(col: Column | str) -> Column:
    """Text without the marks that canonical decomposition splits off: ``São`` becomes ``Sao``, however it is encoded."""
    return F.translate(F.col(col) if isinstance(col, str) else col, *_accented())
