"""Collector-number expressions: natural sort keys and zero padding.

The two splits differ on purpose.  Ordering joins *all* digits of a code
into one number and takes the suffix from the *last* non-digit after the
first digit; padding only touches the *first* digit run.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR = "★"  # black star, written as ``*`` in sort keys and as itself in file names


def natural_order_key(code: Column) -> Column:
    """Struct that sorts codes the way a person reads them: 1, 1a, 2, 10, A1.

    Fields, compared in order: prefix (text before the first digit, star as
    ``*``), whether the code has a digit (codes without one sort first),
    the number formed by all its digits (its length without leading zeros,
    then its digits, so any size compares rightly), and the suffix running from the
    last non-digit after the first digit (star as ``*``).
    """
    prefix = F.translate(F.regexp_extract(code, r"^([^0-9]*)", 1), STAR, "*")
    digits = F.regexp_replace(code, r"[^0-9]", "")
    leading = F.regexp_replace(digits, r"^0+", "")
    number = F.when(digits != "", F.struct(F.length(leading).alias("length"), leading.alias("digits")))
    suffix = F.translate(
        F.regexp_extract(code, r"(?s)^[^0-9]*[0-9].*([^0-9][0-9]*)$", 1), STAR, "*")
    return F.struct(
        prefix.alias("prefix"),
        number.isNotNull().alias("has_number"),
        number.alias("number"),
        suffix.alias("suffix"),
    )


def natural_order_columns(code: Column, tiebreak: Column) -> list[Column]:
    """Sort columns for natural order with the catalogue's tie rule:
    longer code first, then the code, then ``tiebreak`` (a unique id)."""
    key = natural_order_key(code)
    return [key.prefix, key.has_number, key.number, key.suffix,
            (-F.length(code)), code, tiebreak]


def pad_code(code: Column, width: int = 5) -> Column:
    """Zero-pad the first digit run of a code so names sort as text.

    ``prefix + run + rest`` where ``run`` is padded with zeros to at least
    ``width`` characters (longer runs are kept whole), then every ``*``
    becomes a black star.  A code without digits gets ``width`` zeros.
    """
    prefix = F.regexp_extract(code, r"^([^0-9]*)", 1)
    run = F.regexp_extract(code, r"^[^0-9]*([0-9]*)", 1)
    rest = F.regexp_extract(code, r"(?s)^[^0-9]*[0-9]*(.*)$", 1)
    padded_run = F.lpad(run, F.greatest(F.lit(width), F.length(run)), "0")
    no_digit = ~code.rlike("[0-9]")
    body = F.when(no_digit, F.concat(code, F.lit("0" * width))).otherwise(
        F.concat(prefix, padded_run, rest))
    return F.translate(body, "*", STAR)
