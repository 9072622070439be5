"""Text expressions: slugs, name folding, Unicode normalisation, terms."""

from __future__ import annotations

import re
import unicodedata
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from folio.session import ship_package

# Letters that Unicode does not decompose but that have a customary ASCII
# spelling in slugs (ligatures, letters with strokes, old English letters).
SPECIAL_TRANSLITERATIONS = {
    "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "ß": "ss", "ẞ": "SS", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D",
    "ħ": "h", "Ħ": "H", "ı": "i", "ŧ": "t", "Ŧ": "T",
    "ð": "d", "Ð": "D", "þ": "th", "Þ": "TH",
}

# Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional.
_LATIN_RANGES = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def _build_transliteration() -> tuple[str, str, list[tuple[str, str]]]:
    """Derive the accent-folding table from Unicode decompositions.

    A Latin letter maps to its compatibility decomposition without
    combining marks when that is plain ASCII; the special letters above
    are added by hand.  Returns single-character source and target strings
    for ``translate`` plus the multi-character replacements.
    """
    src, dst, multi = [], [], []
    for cp in chain(*_LATIN_RANGES):
        ch = chr(cp)
        if ch in SPECIAL_TRANSLITERATIONS:
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch)
                       if not unicodedata.combining(c))
        if not base or base == ch or not base.isascii() or not base.isalnum():
            continue
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi.append((ch, base))
    multi.extend(SPECIAL_TRANSLITERATIONS.items())
    return "".join(src), "".join(dst), multi


_SRC, _DST, _MULTI = _build_transliteration()


def transliterate(col: Column) -> Column:
    """Fold Latin accents, marks and ligatures to ASCII; other text is kept.

    Most texts are ASCII already and skip the many replacements.
    """
    out = F.regexp_replace(col, r"\p{M}+", "")
    out = F.translate(out, _SRC, _DST)
    for ch, base in _MULTI:
        out = F.regexp_replace(out, re.escape(ch), base)
    return F.when(col.rlike(r"[^\x00-\x7F]"), out).otherwise(col)


def slug(col: Column) -> Column:
    """URL slug of a name: ``Séance Æther`` gives ``seance-aether``.

    Transliterate to ASCII, lower-case, drop a comma between two digits
    (``10,000`` gives ``10000``), turn each run of characters other than
    ``a-z0-9`` into one hyphen and trim hyphens.  Characters that cannot be
    transliterated act as separators; NULL gives the empty slug.
    """
    out = F.lower(transliterate(F.coalesce(col, F.lit(""))))
    out = F.regexp_replace(out, r"(?<=[0-9]),(?=[0-9])", "")
    out = F.regexp_replace(out, r"[^a-z0-9]+", "-")
    return F.regexp_replace(out, r"^-+|-+$", "")


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Spark SQL has no built-in for it)."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def squeeze_lower(col: Column) -> Column:
    """Each run of (Unicode) white space to one space, trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))


def fold_name(col: Column) -> Column:
    """Comparison form of a card name: NFC, squeezed white space, lower case."""
    ship_package()
    return squeeze_lower(nfc(col))


def terms(col: Column) -> Column:
    """Array of the maximal runs of Unicode letters or digits, lower-cased."""
    return F.transform(F.regexp_extract_all(col, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def upper_code(col: Column) -> Column:
    """Upper-case a set code with Unicode's full mapping (``ß`` gives ``SS``)."""
    return F.upper(col)
