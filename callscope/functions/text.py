"""Text size columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_bytes(c) -> Column:
    """Length of the text in UTF-8 bytes; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.octet_length(c)


def code_points(c) -> Column:
    """Length of the text in Unicode code points; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.char_length(c)
