"""Text expressions: HTML to text, news and Q&A cleaning, content ids.

Everything here is a built-in Spark expression except entity decoding, which uses the
standard library's ``html.unescape`` in an Arrow UDF (Spark has no
function for HTML character references).
"""

from __future__ import annotations

import html

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# Characters stripped from the ends of a string: the Unicode White_Space property plus the
# separators U+001C..U+001F (the set Python's str.strip removes), in code point order.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Elements that split text into separate pieces.
BLOCK_TAGS = (
    "p", "div", "br", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "table", "tr",
    "td", "th", "blockquote", "pre", "section", "article", "header", "footer", "nav", "hr",
)
# Elements removed with everything inside them.
DROPPED_ELEMENTS = ("head", "script", "style")

_PIECE_SEP = "\u0001"
# One alternation, so that of a comment and an element the one that opens first wins. It comes after
# the bracket, so that other characters are passed over quickly.
_HIDDEN = r"(?is)<(?:!--.*?(?:-->|$)|(" + "|".join(DROPPED_ELEMENTS) + r")\b[^>]*>.*?(?:</\1\s*>|$))"
_BLOCK = r"(?i)</?(" + "|".join(BLOCK_TAGS) + r")\b[^>]*>"
_OTHER_TAG = r"<[/!?]?[A-Za-z][^>]*>"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space, like Python's ``str.strip()``.

    ``btrim`` with an explicit character set: Spark's ``trim`` removes spaces only, and a
    regular expression is several times slower on long texts.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


@arrow_udf(StringType())
def decode_entities(texts: pa.Array) -> pa.Array:
    """Decode HTML character references once (named and numeric)."""
    # Texts without one, null texts among them, stay in Arrow's memory.
    encoded = pa.compute.fill_null(pa.compute.match_substring(texts, "&"), False)
    decoded = [html.unescape(text.as_py()) for text in texts.filter(encoded)]
    return pa.compute.replace_with_mask(texts, encoded, pa.array(decoded, texts.type))


def html_to_text(c) -> Column:
    """HTML body to text: block elements in order, each trimmed, joined by one space.

    Comments and head/script/style elements go first, so markup inside a script cannot
    split text. Block tags split pieces; other tags vanish without a space. Character
    references are decoded once after the tags are gone.
    """
    s = col_of(c)
    s = F.regexp_replace(s, _HIDDEN, "")
    s = F.regexp_replace(s, _BLOCK, _PIECE_SEP)
    s = F.regexp_replace(s, _OTHER_TAG, "")
    s = decode_entities(s)
    pieces = F.transform(F.split(s, _PIECE_SEP), strip_whitespace)
    return F.array_join(F.filter(pieces, lambda p: F.length(p) > 0), " ")


# The apostrophe repair of the news cleaner: the entity and the UTF-8 bytes of U+2019 read
# as Latin-1 both become an ASCII apostrophe.
APOSTROPHE_FORMS = ("&apos;", "â\u0080\u0099")


def clean_news_text(c, keep_non_ascii: bool = False) -> Column:
    """Strip the ends, repair apostrophes, then delete every character above U+007F."""
    s = strip_whitespace(c)
    for form in APOSTROPHE_FORMS:
        s = F.replace(s, F.lit(form), F.lit("'"))
    if not keep_non_ascii:
        s = F.regexp_replace(s, r"[^\x00-\x7F]+", "")
    return s


def clean_qa_text(c) -> Column:
    """Newlines and no-break spaces become spaces, space runs collapse, ends are stripped."""
    s = F.regexp_replace(col_of(c), "[\\n\\xA0]", " ")
    s = F.regexp_replace(s, " {2,}", " ")
    return strip_whitespace(s)


def content_id(c) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes: the content address of a text."""
    return F.md5(F.encode(col_of(c), "UTF-8"))
