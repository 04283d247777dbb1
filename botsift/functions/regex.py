"""Portable regular expressions for Spark's Java engine.

Bot rules are written in the RE2 dialect that warehouse SQL uses. Java's
engine, which backs ``rlike`` and ``regexp_extract``, differs from RE2 in
ways that change which user agents match:

* Java's ``\\b`` treats accented letters as word characters, so ``ébot``
  would not contain the word ``bot``. RE2's ``\\b`` is ASCII-only.
* Java's ``\\s`` matches a vertical tab; RE2's does not.
* Java's ``$`` also matches before a final line terminator and its ``.``
  excludes ``\\r`` and other line separators; RE2 anchors ``$`` at the end
  of the text and its ``.`` excludes only ``\\n``.

:func:`to_java` rewrites a pattern so Java gives the RE2 answer. It only
rewrites escapes and anchors; the structure of the pattern is unchanged.
"""

from __future__ import annotations

import re

WORD = "A-Za-z0-9_"
SPACE = " \\t\\n\\f\\r"

WORD_BOUNDARY = f"(?:(?<![{WORD}])(?=[{WORD}])|(?<=[{WORD}])(?![{WORD}]))"
NOT_WORD_BOUNDARY = f"(?:(?<![{WORD}])(?![{WORD}])|(?<=[{WORD}])(?=[{WORD}]))"

_OUTSIDE_CLASS = {
    "b": WORD_BOUNDARY,
    "B": NOT_WORD_BOUNDARY,
    "s": f"[{SPACE}]",
    "S": f"[^{SPACE}]",
    "w": f"[{WORD}]",
    "W": f"[^{WORD}]",
    "d": "[0-9]",
    "D": "[^0-9]",
    "z": "\\z",
    "A": "\\A",
}

_INSIDE_CLASS = {"s": SPACE, "w": WORD, "d": "0-9"}


def to_java(pattern: str) -> str:
    """Return a Java regex that matches exactly what ``pattern`` matches in RE2.

    Handles the escapes ``\\b \\B \\s \\S \\w \\W \\d \\D``, the anchor ``$`` and
    the dot, both outside and inside character classes. Other escapes pass
    through unchanged.
    """
    out: list[str] = []
    i = 0
    in_class = False
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            nxt = pattern[i + 1]
            if not in_class and nxt == "b":
                out.append(_boundary(pattern, i))
                i += 2
                continue
            if in_class:
                out.append(_INSIDE_CLASS.get(nxt, "\\" + nxt))
            else:
                out.append(_OUTSIDE_CLASS.get(nxt, "\\" + nxt))
            i += 2
            continue
        if in_class:
            if ch == "]" and not _class_just_opened(pattern, i):
                in_class = False
            elif ch == "[":
                out.append("\\[")
                i += 1
                continue
            out.append(ch)
            i += 1
            continue
        if ch == "[":
            in_class = True
            out.append(ch)
        elif ch == "$":
            out.append("\\z")
        elif ch == ".":
            out.append("[^\\n]")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


_WORD_CHARS = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_")
_BEFORE_WORD = f"(?<![{WORD}])"
_AFTER_WORD = f"(?![{WORD}])"


def _branches(pattern: str) -> list[str]:
    """``pattern`` cut at its outermost ``|``."""
    depth, out = 0, [""]
    for part in re.findall(r"\\.|\[[^\]]*\]|.", pattern, re.S):
        depth += (part == "(") - (part == ")")
        if part == "|" and not depth:
            out.append("")
        else:
            out[-1] += part
    return out


def required_literals(pattern: str) -> list[str] | None:
    """Plain texts one of which is in every match of ``pattern``, or None if none are known.

    Searching for them first is much cheaper than running the expression.
    """
    if "(?" in pattern:
        return None
    found: list[str] = []
    for branch in _branches(pattern.replace(r"\b", "")):
        if branch.startswith("(") and branch.endswith(")") and _matching_open(branch, len(branch) - 1) == 0:
            nested = required_literals(branch[1:-1])
            if nested is None:
                return None
            found += nested
            continue
        # Groups, classes and optional characters end a run of plain text.
        plain, before = branch, None
        while plain != before:
            plain, before = re.sub(r"\([^()]*\)(?:[?*+]|\{[^}]*\})?", "\0", plain), plain
        plain = re.sub(r"(?:\[[^\]]*\]|\\[a-zA-Z])(?:[?*+]|\{[^}]*\})?|(?:\\.|[^\\])(?:[?*]|\{[^}]*\})", "\0", plain)
        runs = [r.replace("\\", "") for r in re.findall(r"(?:[a-z0-9_ -]|\\[.-])+", plain)]
        best = max(runs, key=len, default="")
        if len(best) < 3:
            return None
        found.append(best)
    return found


def _is_word_literal(pattern: str, i: int) -> bool:
    escaped = i > 0 and pattern[i - 1] == "\\" and not (i > 1 and pattern[i - 2] == "\\")
    return 0 <= i < len(pattern) and pattern[i] in _WORD_CHARS and not escaped


def _alternatives(pattern: str, open_idx: int) -> tuple[list[str], int] | None:
    """Top-level alternatives of the plain group opening at ``open_idx`` and its end."""
    depth, start, parts, j = 0, open_idx + 1, [], open_idx
    while j < len(pattern):
        c = pattern[j]
        if c == "\\":
            j += 2
            continue
        if c in "[":
            return None
        if c == "(":
            depth += 1
        elif c == ")":
            depth -= 1
            if depth == 0:
                parts.append(pattern[start:j])
                return parts, j
        elif c == "|" and depth == 1:
            parts.append(pattern[start:j])
            start = j + 1
        j += 1
    return None


def _starts_with_word(branch: str) -> bool:
    if branch.startswith("("):
        alts = _alternatives(branch, 0)
        return bool(alts) and all(_starts_with_word(a) for a in alts[0]) and not branch[alts[1] + 1:alts[1] + 2] in ("?", "*")
    # An optional first character may be absent, and then another one meets the boundary.
    return bool(branch) and _is_word_literal(branch, 0) and branch[1:2] not in ("?", "*", "{")


def _ends_with_word(branch: str) -> bool:
    if not branch:
        return False
    if branch.endswith(")"):
        open_idx = _matching_open(branch, len(branch) - 1)
        if open_idx is None:
            return False
        alts = _alternatives(branch, open_idx)
        return bool(alts) and all(_ends_with_word(a) for a in alts[0])
    if branch.endswith("?") and branch[-2:-1] == ")":
        open_idx = _matching_open(branch, len(branch) - 2)
        return open_idx is not None and _ends_with_word(branch[:-1]) and _ends_with_word(branch[:open_idx])
    return _is_word_literal(branch, len(branch) - 1)


def _matching_open(pattern: str, close_idx: int) -> int | None:
    depth = 0
    for j in range(close_idx, -1, -1):
        if pattern[j] == ")" and (j == 0 or pattern[j - 1] != "\\"):
            depth += 1
        elif pattern[j] == "(" and (j == 0 or pattern[j - 1] != "\\"):
            depth -= 1
            if depth == 0:
                return j
    return None


def _boundary(pattern: str, i: int) -> str:
    """Java form of the ``\\b`` at ``i``.

    Next to an element that always matches a word character the boundary
    only needs to look at the other side, which keeps the engine's fast
    literal search usable; otherwise both sides are tested.
    """
    after = pattern[i + 2:].split("|", 1)[0] if "(" not in pattern[i + 2:i + 3] else pattern[i + 2:]
    before = pattern[:i].rsplit("|", 1)[-1] if ")" not in pattern[i - 1:i] else pattern[:i]
    if after and _starts_with_word(after):
        return _BEFORE_WORD
    if before and _ends_with_word(before):
        return _AFTER_WORD
    return WORD_BOUNDARY


def _class_just_opened(pattern: str, i: int) -> bool:
    """True when the ``]`` at ``i`` is a literal first member of a class."""
    j = i - 1
    if j >= 0 and pattern[j] == "^":
        j -= 1
    return j >= 0 and pattern[j] == "[" and (j == 0 or pattern[j - 1] != "\\")
