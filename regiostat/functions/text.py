"""Text and code expressions.

Place names arrive spelled in different case, with or without accents and
with trailing spaces.  Comparisons therefore use folded keys built from plain
column expressions, so joins on them stay ordinary hash joins that can be
broadcast, and filters stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented lower-case letters of Portuguese and their plain letters, position by position.
ACCENTED = "áàâãäçéèêëíìîïñóòôõöúùûü"
PLAIN = "aaaaaceeeeiiiinooooouuuu"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without trailing spaces: how codes are compared."""
    return F.rtrim(_col(c))


def fold_key(c: Column | str) -> Column:
    """Key that ignores case and trailing spaces (ordinary text comparison)."""
    return F.lower(F.rtrim(_col(c)))


def name_key(c: Column | str) -> Column:
    """Key that ignores case, accents and trailing spaces (place-name matching)."""
    return F.translate(fold_key(c), ACCENTED, PLAIN)


def code_length(c: Column | str) -> Column:
    """Length of a code without its trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def code_prefix(c: Column | str, n: int) -> Column:
    """The first ``n`` characters of a code: its district or municipality part."""
    return F.substring(_col(c), 1, n)


def restore_leading_zero(c: Column | str, lengths: tuple[int, ...] = (3, 5)) -> Column:
    """Put one '0' in front of codes whose trimmed length is in ``lengths``.

    Codes that lost their leading zero have an odd length; any other code,
    null included, is returned unchanged.
    """
    c = _col(c)
    return F.when(code_length(c).isin(*lengths), F.concat(F.lit("0"), c)).otherwise(c)


def parent_code(c: Column | str, child_min_length: int = 5, width: int = 4) -> Column:
    """Parent code of a child code, or null when the code is too short to have one.

    Used as an equi-join key, so attaching children to parents is a hash join
    rather than a ``startswith`` theta join.
    """
    c = _col(c)
    return F.when(code_length(c) >= child_min_length, code_prefix(c, width))


def is_blank(c: Column | str) -> Column:
    """True for an empty or all-space text (null stays null)."""
    return F.trim(_col(c)) == F.lit("")
