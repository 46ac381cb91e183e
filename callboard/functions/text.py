"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white-space character (tab and no-break space included).
WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"


def spelling_key(text) -> Column:
    """Lower-case, outer white space removed, inner runs folded to one space.

    Two company names with the same key differ only in case or spacing.
    """
    c = F.col(text) if isinstance(text, str) else text
    folded = F.regexp_replace(F.lower(c), WHITE_SPACE_RUN, " ")
    return F.regexp_replace(folded, r"^ | $", "")
