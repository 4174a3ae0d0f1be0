"""Text cleaning expressions for listing attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# ASCII separators 0x1c-0x1f.
_WS = r"[\s\x{1c}-\x{1f}]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col, _OUTER_WS, "")


def norm_key(col: Column) -> Column:
    """Case- and outer-space-insensitive matching key."""
    return F.lower(strip(col))


# Room-count suffix removed from property types: one digit, a space, 'room'
# and any one further character (so 'hdb 4 rooms' loses ' 4 rooms').
ROOM_SUFFIX = r"\d room."
# Renames applied after cleaning, in order.
PROPERTY_TYPE_RENAMES = (("land only", "landed"), ("shophouse", "walk-up"))


def clean_property_type(col: Column) -> Column:
    """Lower-case, drop the room-count suffix, strip, then apply the renames."""
    out = strip(F.regexp_replace(F.lower(col), ROOM_SUFFIX, ""))
    for old, new in PROPERTY_TYPE_RENAMES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


LEASEHOLD = "99-year leasehold"
FREEHOLD = "freehold"


def clean_tenure(col: Column) -> Column:
    """'1..' leases become 99-year leasehold; other 18-character values freehold.

    The first rule is applied before the second, so a value it rewrote is
    never re-examined; anything else (including NULL) is kept.
    """
    return (F.when(col.startswith("1"), F.lit(LEASEHOLD))
            .when(F.length(col) == 18, F.lit(FREEHOLD))
            .otherwise(col))


def event_type(col: Column) -> Column:
    """Normalised event type: trimmed and lower-cased."""
    return F.lower(strip(col))


def whole_number_text(col: Column) -> Column:
    """Integer part of a number written without decimals (NULL stays NULL)."""
    return F.when(col.isNull() | F.isnan(col), F.lit(None)).otherwise(
        col.cast("long").cast("string"))
