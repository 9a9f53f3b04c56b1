"""Text expressions: byte decoding, line tests and tokenizers.

All are built-in Spark expressions, so they run inside generated code.
Regular expressions end with ``\\z`` rather than ``$`` because ``$`` also
matches before a final line break, which would accept values ending in CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, LF, VT, FF and CR.
WHITESPACE_RUN = "[ \\t\\n\\u000B\\f\\r]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD; null stays null."""
    return F.make_valid_utf8(col_of(c).cast("string"))


def one_line(c) -> Column:
    """Replace every LF and CR with a space so a value is one text line."""
    return F.translate(col_of(c), "\n\r", "  ")


def is_blank(c) -> Column:
    """True when every character is at or below U+0020 (the empty string included)."""
    return ~col_of(c).rlike("[^\\x00-\\x20]")


def drop_final_cr(c) -> Column:
    """Drop one trailing carriage return, as left by CRLF line endings."""
    return F.regexp_replace(col_of(c), "\\r\\z", "")


def whitespace_tokens(c) -> Column:
    """Words separated by runs of ASCII whitespace; empty tokens are dropped."""
    return F.filter(F.split(col_of(c), WHITESPACE_RUN, -1), lambda t: F.length(t) > 0)


def space_tokens(c) -> Column:
    """Tokens split on every single space after trailing spaces are dropped.

    A double space yields an empty token, an empty line yields one empty token
    and a line of spaces yields none; tabs stay inside tokens.
    """
    c = col_of(c)
    stripped = F.regexp_replace(c, " +\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def code_points(c) -> Column:
    """The Unicode code points of a string, in order; an empty string gives none.

    Splitting on the empty pattern cuts between code points (a surrogate
    pair stays whole); only the empty string needs a special case.
    """
    c = col_of(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, "", -1))


def first_code_point(c) -> Column:
    return F.substring(col_of(c), 1, 1)


def text_before(c, sep: str) -> Column:
    """Text before the first ``sep``, or the whole value when it has none."""
    return F.substring_index(col_of(c), sep, 1)


def parse_one_json(text) -> Column:
    """``text`` as a VARIANT if it is exactly one JSON document, else null.

    The parser alone stops after the first document.  Text behind it cannot
    stand both as an array's element and as an object's member.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() \
        & F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull()
    return F.when(whole, F.try_parse_json(text))
