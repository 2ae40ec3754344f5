"""Column expressions for normalizing ERP and POS codes and escaping text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

_MARKUP_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_MAX_FILENAME_LENGTH = 120


def strip_leading_zeros(code: ColumnOrName) -> Column:
    """Strip leading zeros to convert an ERP material number to a POS item number.

    An all-zero code becomes an empty string.
    """
    return F.ltrim(code, F.lit("0"))


def clean_code(code: ColumnOrName) -> Column:
    """Cast a code or number to a string and trim surrounding spaces."""
    return F.trim(as_column(code).cast("string"))


def collate_case_insensitive_rtrim(code: ColumnOrName) -> Column:
    """Apply a collation that ignores case and trailing spaces, as many databases do."""
    return F.collate(code, "UTF8_LCASE_RTRIM")


def escape_markup(text: ColumnOrName) -> Column:
    """Escape text for use as HTML or XML element content."""
    for character, entity in _MARKUP_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape_markup(text: ColumnOrName) -> Column:
    for character, entity in reversed(_MARKUP_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def to_safe_filename(text: ColumnOrName) -> Column:
    """Percent-encode text as a file name. Long names are truncated and given a hash suffix to keep them unique."""
    encoded = F.url_encode(text)
    digest = F.sha2(text, 256)
    truncated = F.concat_ws(
        "~", F.substring(encoded, 1, _MAX_FILENAME_LENGTH - 65), digest
    )
    return F.when(F.length(encoded) > _MAX_FILENAME_LENGTH, truncated).otherwise(
        encoded
    )
