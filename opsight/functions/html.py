"""Product-link extraction from page HTML with JVM regular expressions.

One pattern reads a page from start to end, so whatever starts first wins: a
comment, script or style hides the anchors inside it, and a quoted value that
looks like markup hides nothing. Attributes are read in order, each value as a
whole; names ignore case, and the first attribute of a name counts.
"""

from __future__ import annotations

import html as python_html
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One attribute: a name, and a double-, single- or unquoted value. Possessive
#: quantifiers keep an unclosed tag on a truncated page from backtracking.
ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""

#: Comments, scripts and styles (an unterminated one runs to the end of the page),
#: anchors (group 1), and all other tags.
MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(?:script(?=[\s/>]).*?</script|style(?=[\s/>]).*?</style)(?=[\s/>])[^>]*+(?:>|\z)"
    r"|<(?:script|style)(?=[\s/>]).*"
    r"|(<a(?=[\s/>])(?:[\s/]++|" + ATTRIBUTE + r")*+>)"
    r"|</?[a-z][^\s/>]*+(?:[\s/]++|" + ATTRIBUTE + r")*+>"
)

#: Character references, and the text between them. A name without a semicolon
#: before an equals sign is part of a query string.
REFERENCE_OR_TEXT = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z][A-Za-z0-9]*+(?:;|(?!=))|[^&]++|&"


def _attribute(attributes: Column, name: str) -> Column:
    """Value of the first attribute called ``name``; NULL when absent or without a value."""
    pattern = r"""(?is)^""" + name + r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|(.*))$"""
    named = F.filter(attributes, lambda a: F.lower(F.regexp_extract(a, r"^.[^=\s]*", 0)) == name)
    first = F.try_element_at(named, F.lit(1))
    value = F.concat(*[F.regexp_extract(first, pattern, i) for i in (1, 2, 3)])
    return F.when(first.contains("="), value)


def _character(reference: Column) -> Column:
    """The text a reference stands for; anything else stays as it is."""
    digits = F.regexp_extract(reference, r"^&#([0-9]+)", 1)
    hex_digits = F.regexp_extract(reference, r"^&#[xX]([0-9a-fA-F]+)", 1)
    code = F.when(digits != "", F.conv(digits, 10, 10)).otherwise(F.conv(hex_digits, 16, 10)).try_cast("long")
    # References to the C1 range mean Windows characters; the table follows from the standard library's rule.
    windows = F.create_map(*[F.lit(x) for n in range(128, 160) for x in (n, python_html.unescape(f"&#{n};"))])
    valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    numeric = (F.when(code.between(128, 159), F.try_element_at(windows, code.cast("int")))
               .when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise("\ufffd"))
    names = F.create_map(*[F.lit(x) for pair in html5.items() for x in pair])
    return (F.when(reference == "&amp;", "&").when(reference.startswith("&#") & (F.length(reference) > 2), numeric)
            .when(reference.startswith("&") & (F.length(reference) > 1),
                  F.coalesce(F.try_element_at(names, F.substr(reference, F.lit(2))), reference))
            .otherwise(reference))


def decode_references(value: Column) -> Column:
    """Replace each character reference once, by name or by number."""
    parts = F.regexp_extract_all(value, F.lit(REFERENCE_OR_TEXT), 0)
    return F.when(value.contains("&"), F.array_join(F.transform(parts, _character), "")).otherwise(value)


def product_links(html: Column, class_token: str | None = "look_for_me") -> Column:
    """Ordered hrefs of the anchors carrying ``class_token`` (any anchor if None)."""
    anchors = F.filter(F.regexp_extract_all(html, F.lit(MARKUP), 1), lambda tag: tag != "")
    inside = lambda tag: F.regexp_extract_all(F.substr(tag, F.lit(3)), F.lit(ATTRIBUTE), 0)
    found = F.transform(F.transform(anchors, inside), lambda a: F.struct(
        _attribute(a, "href").alias("href"), _attribute(a, "class").alias("tokens")))

    def wanted(anchor: Column) -> Column:
        ok = anchor["href"].isNotNull()
        if class_token is not None:
            ok = ok & F.coalesce(F.array_contains(F.split(anchor["tokens"], r"\s+"), class_token), F.lit(False))
        return ok

    return F.transform(F.filter(found, wanted), lambda anchor: decode_references(anchor["href"]))


def html_escape(value: Column) -> Column:
    """Escape &, <, >, " and ' for HTML text and attribute values."""
    out = F.replace(value, F.lit("&"), F.lit("&amp;"))
    for char, ref in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(char), F.lit(ref))
    return out
