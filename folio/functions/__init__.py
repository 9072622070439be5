"""Column expressions: every function takes and returns a ``Column``.

All of them compile to JVM-side expressions except ``nfc``, a vectorised
pandas UDF for Unicode normalisation, which Spark SQL lacks.
"""

from folio.functions.codes import natural_order_key, pad_code
from folio.functions.text import fold_name, nfc, slug, terms, upper_code

__all__ = [
    "fold_name", "natural_order_key", "nfc", "pad_code",
    "slug", "terms", "upper_code",
]
