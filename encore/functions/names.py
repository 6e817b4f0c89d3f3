"""Performer-name grammar, applied as one native regular expression per text.

A name is an optional title, a first word, an optional middle part and a last
word, all in ASCII letters; names are found left to right as the leftmost,
non-overlapping, greedy matches of the pattern below.  Spark evaluates it with
``regexp_extract_all`` inside whole-stage code, so there is no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that count as white space inside a name: the full set of
# Unicode white space that Python's ``str.isspace`` accepts (tab, line feed,
# vertical tab, form feed, carriage return, the four information separators,
# space, next line, no-break space, ogham space, the en quad to hair space
# block, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space).  Written with ``\x{..}`` escapes,
# which the Java and RE2 regular-expression engines both read.
WHITESPACE_CHARS = (r"\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
WHITESPACE = "[" + WHITESPACE_CHARS + "]"

# The four parts of a performer name, in order.
TITLE = r"(?:[A-Z][a-z]*\." + WHITESPACE + r"*)?"        # optional title such as "Dr. "
FIRST = r"[A-Z][a-z]+,?" + WHITESPACE + r"+"              # first word, optional comma
MIDDLE = r"(?:[A-Z][a-z]*\.?" + WHITESPACE + r"*)?"      # optional middle word or initial
LAST = r"[A-Z][a-z]+"                                     # last word
NAME_PATTERN = TITLE + FIRST + MIDDLE + LAST


def extract_names(text: Column) -> Column:
    """All name-shaped phrases of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(text, F.lit(NAME_PATTERN), 0)


def normalize_line_breaks(text: Column) -> Column:
    """Replace each carriage return by ", " so names on adjacent lines stay apart."""
    return F.replace(text, F.lit("\r"), F.lit(", "))
