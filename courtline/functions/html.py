"""Column expressions that read HTML markup: rows, cells, anchors, attributes, text.

Everything here compiles to Spark's JVM regular-expression and string functions, so a
page is parsed inside whole-stage code generation with no Python worker. Patterns match
raw markup rather than a DOM: cells are found by their `data-stat` attribute wherever it
sits among the attributes and whatever quotes it uses, and HTML comments are read like
any other text (the playoff table is printed inside one).
"""

from __future__ import annotations

import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character reference, or what stands between two.
REFERENCE_OR_TEXT = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);|[^&]+|&"

ROW = r"(?is)<tr\b[^>]*>.*?</tr\s*>"
ANCHOR = r"(?is)<a\b([^>]*)>(.*?)</a\s*>"
TFOOT = r"(?is)<tfoot\b[^>]*>(.*?)</tfoot\s*>"
BODY = r"(?s)(?i:<body).*?</body>"
TAG = r"(?s)<[^>]*>"


# The named references of HTML 5 with their text, between characters that no text holds.
ENTRY, MEANS = "\x01", "\x02"
NAMED_REFERENCES = ENTRY.join(f"&{name}{MEANS}{text}" for name, text in html5.items() if name.endswith(";"))

# Numbers 128 to 159 are control characters in Unicode, but pages mean what Windows has there.
CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
MEANT = bytes(range(0x80, 0xA0)).decode("cp1252", errors="surrogateescape")
CONTROLS, MEANT = ("".join(c) for c in zip(*[(a, b) for a, b in zip(CONTROLS, MEANT) if ord(b) < 0xD800]))


def decode_references(c: Column) -> Column:
    """Replaces named and numeric character references, each once and in a single pass, so
    `&amp;#38;` gives `&#38;`. Unknown names and impossible numbers stay as written."""
    def coded(part: Column) -> Column:
        named = F.try_element_at(F.str_to_map(F.lit(NAMED_REFERENCES), F.lit(ENTRY), F.lit(MEANS)), part)
        code = F.regexp_extract(part, "^&#([0-9]+);$", 1).try_cast("int")
        hexadecimal = F.conv(F.regexp_extract(part, "^&#[xX]([0-9a-fA-F]+);$", 1), 16, 10).try_cast("int")
        return F.struct(part.alias("text"), named.alias("named"), F.coalesce(code, hexadecimal).alias("code"))

    def decoded(part: Column) -> Column:
        code = part["code"]
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        character = F.translate(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"), CONTROLS, MEANT)
        return F.coalesce(part["named"], F.when(valid, character), part["text"])

    parts = F.transform(F.regexp_extract_all(c, F.lit(REFERENCE_OR_TEXT), F.lit(0)), coded)
    return F.when(c.contains("&"), F.array_join(F.transform(parts, decoded), "")).otherwise(c)


def trim_space(c: Column) -> Column:
    """Strip outer white space, Unicode spaces included (Java's `\\s` alone misses them)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, TAG, "")


def clean_text(c: Column) -> Column:
    """Visible text of a fragment: tags removed, references decoded, outer space trimmed."""
    return trim_space(decode_references(strip_tags(c)))


def rows(html: Column) -> Column:
    """Array of the page's `<tr>` elements, markup included, in page order."""
    return F.regexp_extract_all(html, F.lit(ROW), 0)


def footer_rows(html: Column) -> Column:
    """Array of the `<tr>` elements inside `<tfoot>` sections, in page order."""
    return F.flatten(F.transform(
        F.regexp_extract_all(html, F.lit(TFOOT), 1),
        lambda foot: F.regexp_extract_all(foot, F.lit(ROW), 0),
    ))


def without_footers(html: Column) -> Column:
    return F.regexp_replace(html, TFOOT, "")


def cell_pattern(stat: str) -> str:
    """A `<th>`/`<td>` cell whose `data-stat` is `stat`; group 2 is its content."""
    s = re.escape(stat)
    return (r"(?is)<(t[hd])\b[^>]*?\bdata-stat\s*=\s*[\"']?" + s
            + r"[\"']?(?=[\s>/])[^>]*>(.*?)</\1\s*>")


def cell_tag_pattern(stat: str) -> str:
    """The opening tag of a cell whose `data-stat` is `stat`; group 1 is its attributes."""
    s = re.escape(stat)
    return r"(?is)<t[hd]\b([^>]*?\bdata-stat\s*=\s*[\"']?" + s + r"[\"']?(?=[\s>/])[^>]*)>"


def cell(fragment: Column, stat: str) -> Column:
    """Raw content of the first cell with this `data-stat`; '' when there is none."""
    return F.regexp_extract(fragment, cell_pattern(stat), 2)


def cells(fragment: Column, stat: str) -> Column:
    """Raw contents of every cell with this `data-stat`, in order."""
    return F.regexp_extract_all(fragment, F.lit(cell_pattern(stat)), 2)


def has_cell(fragment: Column, stat: str) -> Column:
    return fragment.rlike(cell_pattern(stat))


def cell_attribute(fragment: Column, stat: str, name: str) -> Column:
    """Value of attribute `name` on the first cell with this `data-stat`."""
    return attribute(F.regexp_extract(fragment, cell_tag_pattern(stat), 1), name)


# Any cell carrying a data-stat; group 2 is the data-stat value, group 3 the content.
ANY_STAT_CELL = (r"(?is)<(t[hd])\b[^>]*?\bdata-stat\s*=\s*[\"']?([^\"'\s>]+)[\"']?"
                 r"(?=[\s>/])[^>]*>(.*?)</\1\s*>")


def stat_cells(fragment: Column) -> Column:
    """struct(names, contents): every data-stat cell of a row, tokenised in one pass, so
    that looking up many stats costs one scan of the row instead of one per stat. The
    contents are already numeric-cell text: tags such as `<strong>` removed, trimmed."""
    return F.struct(
        F.regexp_extract_all(fragment, F.lit(ANY_STAT_CELL), 2).alias("names"),
        F.transform(F.regexp_extract_all(fragment, F.lit(ANY_STAT_CELL), 3),
                    lambda c: trim_space(strip_tags(c))).alias("contents"),
    )


def lookup_value(cells: Column, stat: str) -> Column:
    """Text of the first cell named `stat` in `stat_cells` output; '' if there is none."""
    i = F.array_position(cells["names"], F.lit(stat))
    return F.coalesce(F.get(cells["contents"], (i - 1).cast("int")), F.lit(""))


def cell_text(fragment: Column, stat: str) -> Column:
    return clean_text(cell(fragment, stat))


def cell_value(fragment: Column, stat: str) -> Column:
    """Text of a numeric cell: tags such as `<strong>` removed, trimmed, not decoded."""
    return trim_space(strip_tags(cell(fragment, stat)))


def attribute_pattern(name: str) -> str:
    n = re.escape(name)
    return r"(?is)(?:^|\s)" + n + r"\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"


def attribute(tag_attributes: Column, name: str) -> Column:
    """Value of an attribute as written, without its quotes; '' when absent."""
    p = attribute_pattern(name)
    return F.concat(
        F.regexp_extract(tag_attributes, p, 1),
        F.regexp_extract(tag_attributes, p, 2),
        F.regexp_extract(tag_attributes, p, 3),
    )


def has_attribute(tag_attributes: Column, name: str) -> Column:
    return tag_attributes.rlike(r"(?is)(?:^|\s)" + re.escape(name) + r"\s*=")


def anchors(fragment: Column) -> Column:
    """Array of struct(attrs, content) for every `<a ...>...</a>`, in order of their start."""
    return F.arrays_zip(
        F.regexp_extract_all(fragment, F.lit(ANCHOR), 1).alias("attrs"),
        F.regexp_extract_all(fragment, F.lit(ANCHOR), 2).alias("content"),
    )


def first_anchor_href(fragment: Column) -> Column:
    return attribute(F.regexp_extract(fragment, ANCHOR, 1), "href")


def first_anchor_text(fragment: Column) -> Column:
    return clean_text(F.regexp_extract(fragment, ANCHOR, 2))


def body(html: Column) -> Column:
    """From the first `<body` (any case) through the first `</body>` after it; else NULL."""
    return F.regexp_substr(html, F.lit(BODY))


def is_complete(html: Column) -> Column:
    """A body that was not cut off: it still holds the closing `</body>` tag."""
    return F.coalesce(html.contains("</body>"), F.lit(False))
