"""Column expressions for the composite ``address`` field.

An address is ``street, house number, postcode`` held in one string.  The
parts are cut at every comma and only outer U+0020 spaces are trimmed, so tabs
and no-break spaces stay and fail the format checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-part format of each address part: street, house number, postcode.
STREET_PATTERN = r"^[A-Za-z0-9 ]+\z"
HOUSE_NUMBER_PATTERN = r"^[0-9]+\z"
POSTCODE_PATTERN = r"^[0-9]{4} [A-Z]{2}\z"

# Postcode search used by the mailing list: four digits, an optional space or
# tab, two letters of either case, anywhere in the text (leftmost match).
POSTCODE_SEARCH_PATTERN = r"([0-9]{4}[ \t]?[A-Za-z]{2})"

PART_NAMES = ("street_name", "house_number", "zip_code")
PART_PATTERNS = {
    "street_name": STREET_PATTERN,
    "house_number": HOUSE_NUMBER_PATTERN,
    "zip_code": POSTCODE_PATTERN,
}


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def address_part(address, index: int) -> Column:
    """Part ``index`` (0-based) of the address, outer spaces trimmed.

    A part that does not exist is null, an empty part is ''.  ``F.get`` keeps
    an out-of-range index null whether or not ANSI mode is on.
    """
    return F.trim(F.get(F.split(_as_col(address), ",", -1), index))


def address_parts(address="address") -> dict[str, Column]:
    """street_name, house_number and zip_code expressions for an address."""
    return {name: address_part(address, i) for i, name in enumerate(PART_NAMES)}


def part_fails(part: Column, pattern: str, strict: bool = False) -> Column:
    """True when the part breaks its pattern.

    By default a missing part does not fail (the check passes it); with
    ``strict`` a missing part is a violation too.  The result is never null.
    """
    bad = F.coalesce(~part.rlike(pattern), F.lit(strict))
    return bad


def extract_postcode(address="address") -> Column:
    """Leftmost postcode-like substring; '' when none, null for null."""
    return F.regexp_extract(_as_col(address), POSTCODE_SEARCH_PATTERN, 1)
