"""Text folding for accent- and case-insensitive matching."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from macrolens.functions.parsing import strip_space


@F.arrow_udf(StringType())
def _fold_arrow(values: pa.Array) -> pa.Array:
    decomposed = pc.utf8_normalize(values, "NFKD")
    ascii_only = pc.replace_substring_regex(decomposed, r"[^\x00-\x7f]", "")
    return pc.utf8_lower(ascii_only)


def fold_text(c) -> Column:
    """NFKD decomposition, every non-ASCII character dropped, then lower case.

    ``1º Mês`` gives ``1o mes``; ``Straße`` gives ``strae``; white space is
    kept. Runs as an Arrow-batched function: Spark SQL has no Unicode
    normalization, and the Arrow kernels work on whole batches in C++.
    """
    return _fold_arrow(F.col(c) if isinstance(c, str) else c)


def fold_label(c) -> Column:
    """``fold_text`` of the trimmed text, used for catalog values and sectors."""
    return fold_text(strip_space(c))
