"""Removal of experiment-script elements from HTML, as Spark column expressions.

The page is cut into tokens that together hold every character exactly
once: comments, whole ``<textarea>`` elements, whole ``<script>`` elements,
other tags with their attributes, runs of text, and lone ``<`` characters. Script tokens that load or mention
the experiment script are replaced by the empty string and the tokens are
joined again, so every other byte of the page is unchanged.

The tokenizer is deliberately small rather than a full HTML parser: it
honours quoted attribute values (a ``>`` inside quotes does not end a
tag), treats comments and text areas as text, and matches tag and
attribute names without regard to case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes delimit a value only right after an equals sign; elsewhere they are ordinary characters.
_ATTRS = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""

TOKEN = (
    r"(?is)<!--.*?-->"
    rf"|<textarea(?=[\s/>]){_ATTRS}>.*?</textarea\s*>"
    rf"|<script(?=[\s/>]){_ATTRS}>.*?</script\s*>"
    rf"|</?[a-z]{_ATTRS}>"
    r"|[^<]++|<"
)
_SCRIPT = r"(?is)^<script[\s/>]"
_OPEN_ATTRS = rf"(?is)^<script({_ATTRS})>"
_BODY = rf"(?is)^<script{_ATTRS}>(.*)</script\s*>$"
_ATTR = r"""([^\s=>/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?"""
_UNQUOTE = r"""^"(.*)"$|^'(.*)'$"""


def _src(token: Column) -> Column:
    """Value of the first ``src`` attribute of a script token, else NULL."""
    attrs = F.regexp_extract(token, _OPEN_ATTRS, 1)
    names = F.transform(F.regexp_extract_all(attrs, F.lit(_ATTR), 1), F.lower)
    values = F.regexp_extract_all(attrs, F.lit(_ATTR), 2)
    pos = F.array_position(names, "src")
    raw = F.when(pos > 0, F.element_at(values, pos.cast("int")))
    return F.regexp_replace(raw, _UNQUOTE, "$1$2")


def is_target(token: Column, marker: str, inline: bool) -> Column:
    src = _src(token)
    has_src = src.isNotNull() & (src != "")
    external = has_src & src.contains(marker)
    target = external
    if inline:
        body = F.regexp_extract(token, _BODY, 1)
        target = external | (~has_src & F.lower(body).contains(marker.lower()))
    return token.rlike(_SCRIPT) & target


def strip_scripts(html: Column, marker: str, inline: bool = True) -> tuple[Column, Column]:
    """``(html_out, removed)`` for one page.

    Removes ``<script>`` elements whose ``src`` contains ``marker``
    (case-sensitive) and, when ``inline`` is on, elements without a ``src``
    whose text mentions ``marker`` in any case.
    """
    tokens = F.regexp_extract_all(html, F.lit(TOKEN), 0)
    kept = F.transform(tokens, lambda t: F.when(is_target(t, marker, inline), F.lit("")).otherwise(t))
    removed = F.size(F.filter(tokens, lambda t: is_target(t, marker, inline)))
    return F.array_join(kept, ""), removed.cast("int")
