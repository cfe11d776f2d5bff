"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set Java's String.trim strips from both
# ends.  Spark's trim() without a set strips only spaces, so a TAB after an
# address would survive it.
EDGE_CHARACTERS = "".join(chr(i) for i in range(0x21))
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def strip_ctl(col: Column | str) -> Column:
    """Remove characters U+0000-U+0020 from both ends of a string column
    (``btrim`` with that character set: no regular expression per row)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(EDGE_CHARACTERS))


def fold_spaces_lower(col: Column | str) -> Column:
    """Fold a label: any Unicode white space (no-break space included) becomes
    one plain space, runs collapse, both ends are stripped, then lower case."""
    c = F.col(col) if isinstance(col, str) else col
    # (?U) makes \s match every Unicode White_Space character; the no-break
    # spaces U+00A0, U+2007 and U+202F are listed as well for clarity.
    spaced = F.regexp_replace(c, r"(?U)[\s\u00a0\u2007\u202f]+", " ")
    return F.lower(F.regexp_replace(spaced, r"^ +| +$", ""))
