"""Zone key normalisation.

Zone codes are five-digit strings.  Typed codes arrive with blanks,
ZIP+4 suffixes, lost leading zeros (a numeric column turns 00501 into
501) or junk.  Only 1-5 ASCII digits are padded; anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(raw: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(raw, r"^\s+|\s+$", "")


def zone_key_from_text(raw: Column) -> Column:
    """Trim, drop a '-' and what follows, left-pad 1-5 digits to five; else null."""
    core = F.split(strip_blanks(raw), "-", 2).getItem(0)
    return F.when(core.rlike("^[0-9]{1,5}$"), F.lpad(core, 5, "0"))


def zone_key_from_number(code: Column) -> Column:
    """A zone code stored as a number (leading zeros lost) to its five-digit text."""
    return F.when((code >= 0) & (code <= 99999), F.lpad(code.cast("long").cast("string"), 5, "0"))
