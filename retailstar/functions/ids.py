"""A short form of ids, for rows that are exchanged.

Ids written as UUIDs are 36 characters of text for 16 bytes, and shuffle files
hardly compress them.  Any other text keeps its bytes, so the short form is
one to one; it does not sort as the text does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_START = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_REST = 2**31 - 1


def short_id(name: str) -> Column:
    """A text as bytes, a UUID at its start taking 16 of them; NULL stays NULL."""
    text = F.col(name).cast("string")
    raw = text.cast("binary")
    digits = F.unhex(F.replace(F.substring(text, 1, 36), F.lit("-"), F.lit("")))
    return (F.when(text.rlike(UUID_START), F.concat(F.lit(b"\x01"), digits, F.substring(raw, 37, _REST)))
            .otherwise(F.concat(F.lit(b"\x00"), raw)))


def full_id(name: str) -> Column:
    """The text that ``short_id`` was given."""
    short = F.col(name)
    digits = [F.hex(F.substring(short, start, size)) for start, size in ((2, 4), (6, 2), (8, 2), (10, 2), (12, 6))]
    uuid = F.lower(F.concat_ws("-", *digits))
    return (F.when(F.substring(short, 1, 1) == F.lit(b"\x01"), F.concat(uuid, F.substring(short, 18, _REST).cast("string")))
            .otherwise(F.substring(short, 2, _REST).cast("string")))
