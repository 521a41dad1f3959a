"""Helpers for splitting HTML on table tags and extracting cell text.

Everything runs in the JVM except HTML entity decoding, which has no built-in Spark function.
"""

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substring,
    transform,
    when,
)

from fixledger.functions.expressions import ColumnOrName
from fixledger.functions.text import strip

# Tags that implicitly close a table, row or cell when its end tag is missing.
TABLE_END_TAGS = "/?table"
ROW_END_TAGS = "/?(?:table|caption|thead|tbody|tfoot|tr)"
CELL_END_TAGS = "/?(?:table|caption|thead|tbody|tfoot|tr|td|th)"

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_ANY_TAG = rf"<[A-Za-z/!?]{_ATTRIBUTES}>"
_NON_CONTENT = r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s>]).*?(?:</\1\s*>|\z)"
_MINUS_SIGN = "\N{MINUS SIGN}"


def strip_non_content(page: ColumnOrName) -> Column:
    """Replace each comment, script and style element with an empty placeholder tag."""
    return regexp_replace(page, _NON_CONTENT, "<!>")


def extract_elements(markup: ColumnOrName, start_tags: str, end_tags: str) -> Column:
    """Extract each tag matching the ``start_tags`` regex, with the markup up to the next ``end_tags`` match."""
    return regexp_extract_all(
        markup,
        lit(
            rf"(?i)\G{_until_tag_pattern(start_tags)}({_element_pattern(start_tags, end_tags)})"
        ),
        1,
    )


def has_nested_table(markup: ColumnOrName) -> Column:
    """Return whether a table opens before the previous one closes. The result is never null."""
    nested_pattern = (
        f"(?i){_element_pattern('table', TABLE_END_TAGS)}{_tag_pattern('table')}"
    )
    return coalesce(rlike(markup, lit(nested_pattern)), lit(False))


def is_header(cell: Column) -> Column:
    """Return whether the cell markup is a ``th`` element."""
    return substring(cell, 3, 1).isin("h", "H")


def has_text(markup: Column) -> Column:
    """Return whether the markup contains any text, including whitespace."""
    return regexp_replace(markup, _ANY_TAG, "") != ""


def extract_text_nodes(markup: ColumnOrName) -> Column:
    """Extract the text nodes as an array, with HTML entities decoded."""
    return arrow_udf(_decode_entities, "array<string>")(
        array_remove(split(markup, _ANY_TAG), "")
    )


def cell_text(cell: Column) -> Column:
    """Join a cell's trimmed text nodes with single spaces and normalize Unicode minus signs to hyphens."""
    text = array_join(transform(extract_text_nodes(cell), strip), " ")
    return when(cell.isNotNull(), replace(text, lit(_MINUS_SIGN), lit("-")))


def _tag_pattern(tag_names: str) -> str:
    return rf"<{tag_names}(?=[\s/>])"


def _until_tag_pattern(tag_names: str) -> str:
    return rf"(?:[^<]++|(?!{_tag_pattern(tag_names)})(?:{_ANY_TAG}|<))*+"


def _element_pattern(start_tags: str, end_tags: str) -> str:
    return f"{_tag_pattern(start_tags)}{_ATTRIBUTES}>{_until_tag_pattern(end_tags)}"


def _decode_entities(pieces: pa.Array) -> pa.Array:
    texts = pieces.values
    entity_mask = pc.match_substring(texts, "&")
    decoded = pa.array(
        map(html.unescape, texts.filter(entity_mask).to_pylist()), texts.type
    )
    return type(pieces).from_arrays(
        pieces.offsets, pc.replace_with_mask(texts, entity_mask, decoded)
    )
