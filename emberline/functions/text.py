"""String expressions for user-entered keys and tags."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_key(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def tag_value(tags_col: str, key: str) -> Column:
    """Return the trimmed, lowercased value of the first tag whose key matches exactly.

    The result is null if the tag is missing or its value is empty.
    """
    position = F.array_position(f"{tags_col}.key", key).cast("int")
    value = F.trim(F.get(f"{tags_col}.value", position - 1))
    return F.lower(F.nullif(value, F.lit("")))
