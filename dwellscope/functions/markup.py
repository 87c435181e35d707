"""HTML text extraction. Uses regular expressions because stored pages are rarely well formed."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
    zip_with,
)

from dwellscope.functions.columns import ColumnOrName

_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
)
# One token inside a tag. A quoted value is a single token, so it may contain ">" or "class=".
_TAG_TOKEN_PATTERN = r"""(?>=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])"""
_TAG_PATTERN = rf"<[/!?]?[A-Za-z]{_TAG_TOKEN_PATTERN}*+>"


def extract_first_lines(page: ColumnOrName, tag: str, css_class: str) -> Column:
    """Extract the first line of markup from each ``tag`` whose class is exactly ``css_class``.

    A line ends at a ``br``, the closing tag or the end of the page. Comments, scripts and styles
    are skipped. Returns an array in document order.
    """
    tag = re.escape(tag)
    css_class = re.escape(css_class)
    class_attr = r"""(?<=[\s"'/])(?i:class)\s*+="""
    opening_tag = (
        rf"<(?i:{tag})[\s/](?:(?!{class_attr}){_TAG_TOKEN_PATTERN})*+"
        rf"""{class_attr}\s*+(?:"{css_class}"|'{css_class}'){_TAG_TOKEN_PATTERN}*+>"""
    )
    line_end = rf"<(?i:br|/{tag})[\s/>]"
    line = rf"(?:[^<]++|(?!{line_end})(?:{_TAG_PATTERN}|<))*+"
    # Capture the line in a lookahead so an unclosed element doesn't consume the next match.
    return regexp_extract_all(
        regexp_replace(page, _NON_CONTENT_PATTERN, ""),
        lit(f"{opening_tag}(?=({line}))"),
        1,
    )


def html_to_text(fragments: ColumnOrName) -> Column:
    """Strip tags, decode entities and collapse whitespace in an array of HTML fragments.

    Only the few strings containing an ampersand are sent from the JVM to Python for decoding.
    """
    stripped = transform(
        fragments, lambda markup: regexp_replace(markup, _TAG_PATTERN, "")
    )
    encoded = transform(stripped, lambda text: when(text.contains("&"), text))
    decoded = arrow_udf(_decode_entities, "array<string>")(encoded)
    texts = zip_with(
        decoded, stripped, lambda unescaped, original: coalesce(unescaped, original)
    )
    return transform(texts, lambda text: trim(regexp_replace(text, r"(?U)\s+", " ")))


def _decode_entities(pages: pa.Array) -> pa.Array:
    texts = pages.values
    is_encoded = pages.values.is_valid()
    decoded = pa.array(map(html.unescape, texts.drop_null().to_pylist()), texts.type)
    return type(pages).from_arrays(
        pages.offsets, pc.replace_with_mask(texts, is_encoded, decoded)
    )
