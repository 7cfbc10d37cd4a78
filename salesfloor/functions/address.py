"""Address parsing: positional parts and the Dutch postcode pattern."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Dutch postcode: four ASCII digits, at most one space, two ASCII letters,
# not touching a letter, digit or underscore on either side.
POSTCODE_PATTERN = r"(?<![\p{L}\p{N}_])[0-9]{4} ?[A-Za-z]{2}(?![\p{L}\p{N}_])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def address_parts(address: Column | str) -> Column:
    """Split on every comma, keeping empty parts and their spaces."""
    return F.split(_col(address), ",", -1)


def positional_parts(address: Column | str) -> dict[str, Column]:
    """Street, postcode and city by the position of the comma-separated parts.

    Three parts are street, postcode and city.  Any other count has no street;
    the first two parts are postcode and city (city NULL for a single part).
    Each part loses its outer spaces and is otherwise unchecked.
    """
    parts = address_parts(address)
    three = F.size(parts) == 3
    street = F.when(three, F.get(parts, 0))
    zipcode = F.when(three, F.get(parts, 1)).otherwise(F.get(parts, 0))
    city = F.when(three, F.get(parts, 2)).otherwise(F.get(parts, 1))
    return {"street": F.trim(street), "zipcode": F.trim(zipcode), "city": F.trim(city)}


def positional_zipcode(address: Column | str) -> Column:
    """The postcode by position: the second of three parts, else the first."""
    return positional_parts(address)["zipcode"]


def pattern_zipcode(address: Column | str) -> Column:
    """The leftmost postcode-shaped substring, as written; NULL if none."""
    return F.regexp_substr(_col(address), F.lit(POSTCODE_PATTERN))


def postcode_region(address: Column | str) -> Column:
    """The first two digits of the address's postcode, as text."""
    return F.substring(pattern_zipcode(address), 1, 2)
