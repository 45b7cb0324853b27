"""Text cleaning expressions.

Spark's ``trim`` only strips ASCII spaces, while editor files carry tabs,
no-break and ideographic spaces, so trimming here uses the Unicode
White_Space property.  Anchors are ``\\A``/``\\z``: Java's ``$`` would also
match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"\p{IsWhite_Space}"


def utrim(c: Column) -> Column:
    """Strip Unicode white space at both ends; null stays null."""
    return F.regexp_replace(c, rf"\A[{WHITE}]+|[{WHITE}]+\z", "")


def utrim_or_empty(c: Column) -> Column:
    """Trimmed text, with null read as ''."""
    return utrim(F.coalesce(c, F.lit("")))


def is_blank(c: Column) -> Column:
    """True for null, '' and white space only."""
    return F.coalesce(utrim(c) == F.lit(""), F.lit(True))


def nonblank(c: Column) -> Column:
    return ~is_blank(c)


def split_names(c: Column, separators: str = ",|") -> Column:
    """Split delimited text at any of ``separators``; trim; drop empty pieces.

    Returns an array; distinctness is left to the caller, which usually
    de-duplicates across rows anyway.
    """
    cls = "".join("\\" + ch if ch in r"\^]-[|" else ch for ch in separators)
    pieces = F.split(F.coalesce(c, F.lit("")), f"[{cls}]")
    return F.filter(F.transform(pieces, utrim), lambda s: s != F.lit(""))


def title_slug(title: Column) -> Column:
    """``t-`` plus the title lower-cased, with each run of characters other
    than a-z, 0-9 and Hangul syllables turned into one dash, and one dash
    removed at either end."""
    body = F.regexp_replace(F.lower(title), "[^a-z0-9\\x{AC00}-\\x{D7A3}]+", "-")
    body = F.regexp_replace(body, r"\A-|-\z", "")
    return F.concat(F.lit("t-"), body)


# Poster file names carry the programme code, e.g. ".../P000000123.jpg".
POSTER_CODE = r"(?i)/(P[0-9]+)\.(jpg|png|webp)"


def poster_code(url: Column) -> Column:
    """Lower-cased programme code of the first poster-file match, else null."""
    return F.lower(F.nullif(F.regexp_extract(F.coalesce(url, F.lit("")), POSTER_CODE, 1), F.lit("")))
