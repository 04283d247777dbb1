"""Personal data in texts: fixed patterns, and candidates judged by boosted trees.

Four kinds are found by pattern and checked by rule: e-mail addresses, IP
addresses, card numbers and phone numbers. They are always reported. Generous
generators then propose every other span that looks remotely like them, with
overlaps. Boosted trees score the candidates by format and context. They learn
from the spans found by rule, rewritten in forms that the patterns miss (a phone
number without its plus sign, a card number with dots) where they stand, against
dates, amounts and other numbers in the same places. A threshold calibrated on
held-out documents picks further spans.
"""

from __future__ import annotations

import bisect
import random
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from botsift.llm.boosting import BoostedTrees, fit_trees

KINDS = ("email", "ip", "card", "phone", "other")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
# A run of digits is tried from its start only: if it fails there, it fails further on.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Tried from the start of a word only, and never backwards, so that long words take linear time.
_CANDIDATES = (re.compile(r"(?<![^\s,;])[^\s,;0-9@]*+[0-9@][^\s,;]*+"), re.compile(r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,40}"))
_SPACED_AT = re.compile(r"\s@\s|[\[({]\s?at\s?[\])}]", re.I)
_ADDRESS = re.compile(r"\w\s?(?:@|[\[({]\s?at\s?[\])}])\s?[\w-]+\.\w", re.I)
_SPACED_EMAIL = re.compile(r"(?<![^\s,;])[^\s,;@]+?\s?(?:@|[\[({]\s?at\s?[\])}])\s?[^\s,;@]+", re.I)
_CUE = re.compile(r"mail|phone|mobile|call|tel|fax|card|account|contact|iban|address", re.I)

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str):
    """Leftmost addresses: the run of permitted characters before each ``@domain``, in linear time."""
    done = 0
    at = _AT_DOMAIN.search(text)
    while at:
        start = at.start() - _LOCAL.match(text[done:at.start()][::-1]).end()
        if start < at.start():
            yield start, at.end()
            done = at.end()
            at = _AT_DOMAIN.search(text, done)
        else:
            at = _AT_DOMAIN.search(text, at.start() + 1)


def pattern_spans(text: str | None) -> list[Span]:
    """Spans found by pattern and rule, by start and then kind."""
    if not text:
        return []
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [("email", *span) for span in (_emails(text) if "@" in text else ())]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 14 <= len(d := digits(m)) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str | None) -> list[tuple[int, int]]:
    """Overlapping spans that hold digits or an at sign, which may be spelled out in brackets."""
    text = text or ""
    patterns = (*_CANDIDATES, _SPACED_EMAIL) if any(m in text for m in "@])}") and _SPACED_AT.search(text) else _CANDIDATES
    return sorted({m.span() for pattern in patterns for m in pattern.finditer(text)})


def other_forms(kind: str, found: str) -> list[str]:
    """The same data in forms that the patterns miss."""
    groups = re.findall("[0-9]+", found)
    digits = "".join(groups)
    if kind == "email":
        name, host = found.split("@")
        names = (name, re.sub("[^A-Za-z]", "", name) or name)
        hosts = (host, re.sub("[0-9-]", "", host).strip(".") or host)
        return [form for n, h in zip(names, hosts) for form in (f"{n} @ {h}", f"{n}[at]{h}", f"{n} (at) {h}", f"{n} [at] {h}", f"{n}@\u00fc{h}", f"{n}@{h[:1]}\u00fc{h[1:]}")]
    if kind == "ip":
        a, b, c, d = (int(g) for g in groups)
        return ["[.]".join(groups), f"2002:{a:02x}{b:02x}:{c:02x}{d:02x}::1", f"2002:{a:02x}{b:02x}:{c:02x}{d:02x}:0:0:0:0:{d:x}"]
    if kind == "card":
        return [mark.join(re.findall(".{1,4}", digits)) for mark in (".", "/", "_", "  ", ". ")]
    country, area, *rest = groups if len(groups) > 2 else [digits[:-9], digits[-9:-7], digits[-7:-4], digits[-4:]]
    rest = rest if len(rest) > 1 else [digits[-7:-4], digits[-4:]]
    national = [mark.join([area, *rest]) for mark in " -."]
    pairs = [mark.join(re.findall("..?", ("0" + digits[-9:]))) for mark in " .-"]
    return [*national, *pairs, f"00{country} {digits[-9:-7]} {digits[-7:-4]} {digits[-4:-2]} {digits[-2:]}", *("0" + n.lstrip("0") for n in national), f"({area}) {'-'.join(rest)}", f"({area}) {' '.join(rest)}",
            f"0{area.lstrip('0')}/{''.join(rest)}", f"0{area.lstrip('0')} {''.join(rest)}", f"0{(area + ''.join(rest)).lstrip('0')}",
            f"00{country} {national[0]}", f"00{country}{area}{''.join(rest)}", f"{country}-{national[1]}"]


def plain_numbers(pick: random.Random) -> list[str]:
    """Numbers that are no personal data: dates, times, amounts, versions, counts and long numbers that are no card's."""
    year, month, day, hour, minute = (pick.randint(*r) for r in ((1900, 2099), (1, 12), (1, 28), (0, 23), (0, 59)))
    number = str(pick.randint(10**15, 10**16 - 1))
    number = number if not _luhn(number) else number[:-1] + str((int(number[-1]) + 1) % 10)
    return [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{year}-{month:02}-{day:02} {hour:02}:{minute:02}:{day:02}",
            f"{year}-{month:02}-{day:02}T{hour:02}:{minute:02}:{day:02}", f"{hour:02}:{minute:02}:{day:02}", f"{month:02}/{day:02}/{year}",
            f"{year}{month:02}{day:02}", f"{year}-{year + day}", f"{pick.randint(1, 10**7)}.{minute:02}", f"{day}.{pick.randint(100, 999)}.{pick.randint(100, 999)}",
            f"{day} {pick.randint(100, 999)} {pick.randint(100, 999)}", f"{month}.{day}.{minute}", str(pick.randint(1, 9) * 10**9 + pick.randint(0, 10**9 - 1)),
            f"{pick.randint(1, 999)} {pick.choice(['000', '500'])} 000", f"{day} @ {minute}", f"@name{day}", f"{day}@{minute}",
            f"https://www.site.example/{year}/{month:02}/{day:02}/page?id={pick.randint(1, 10**6)}", f"www.site.example/{pick.randint(1, 10**9)}",
            f"{pick.getrandbits(32):08x}-{pick.getrandbits(16):04x}-{pick.getrandbits(16):04x}-{pick.getrandbits(16):04x}-{pick.getrandbits(48):012x}",
            str(pick.randint(1, 10**pick.randint(1, 13))), f"978-{month % 10}-{pick.randint(100, 999)}-{pick.randint(10000, 99999)}-{day % 10}",
            *(mark.join(re.findall("....", number)) for mark in (".", "/", "_", "  ", ". ", "-", ""))]


def _may_be_personal(text: str, start: int, end: int) -> bool:
    """Whether a span that no pattern finds looks so much like personal data that it is no safe counterexample."""
    span = text[start:end].strip(".:!?\"'<>[]")
    digits = re.sub("[^0-9]", "", span)
    if re.search(r"\w\s?(@|[\[({]\s?at\s?[\])}])\s?\w", span, re.I):
        return True
    if re.search(r"[^0-9\s().+/_-]", span) or text[start - 1:start].isalnum() or text[end:end + 1].isalnum():
        return False
    if 14 <= len(digits) <= 19:
        return _luhn(digits)
    return 9 <= len(digits) <= 13 and (span[0] in "0(" or len(re.findall("[0-9]+", span)) > 2 or bool(_CUE.search(text[max(0, start - 24):start])))


def _rewritten(text: str, base: list[Span]):
    """Label and features of the candidates at each span found by rule, had it been written in other forms or been a plain number."""
    for kind, start, end in base:
        pick = random.Random(text[start:end])
        forms = other_forms(kind, text[start:end])
        before, after = text[max(0, start - 24):start], text[end:end + 24]
        for label, form in [(1.0, f) for f in pick.sample(forms, min(5, len(forms)))] + [(0.0, f) for f in pick.sample(plain_numbers(pick), 10)]:
            changed, own = before + form + after, (len(before), len(before) + len(form))
            if any(s < own[1] and own[0] < e for _, s, e in pattern_spans(changed)):
                continue
            for s, e in candidates(changed):
                if (s, e) == own or own[0] <= s and e <= own[1] or not label and s < own[1] and own[0] < e:
                    yield label * ((s, e) == own), features(changed, s, e)


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a span, and what stands around it."""
    span, before = text[start:end], text[max(0, start - 24):start]
    groups = re.findall("[0-9]+", span[:200])
    digits, letters = sum(map(len, groups)), sum(c.isalpha() for c in span[:200])
    return [min(len(span), 200), digits, letters, len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            span.count("@"), span.count("."), span.count("-"), span.count(" "), span.count("("), span.startswith("+"),
            sum(c.isupper() for c in span[:200]), sum(c in "=\"'/_:%#" for c in span[:200]), before[-1:] in ("=", ":", '"'),
            before[-1:].isalnum(), text[end:end + 1].isalnum(), bool(_CUE.search(before)),
            14 <= digits <= 19 and _luhn("".join(groups)), span.lstrip("(")[:1] == "0", span.count(":"), span.count("/"),
            len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0, bool(_ADDRESS.search(span[:200]))]


@dataclass
class SpanModel:
    trees: BoostedTrees
    threshold: float

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """The spans found by pattern, and these together with those that the trees add."""
        base = pattern_spans(text)
        free = [c for c in candidates(text) if not any(s < c[1] and c[0] < e for _, s, e in _around(base, *c))]
        if not free or self.threshold > 1:
            return base, base
        chance = self.trees.probability(np.array([features(text, *c) for c in free], float))
        added: list[Span] = []
        for i in np.argsort(-chance, kind="stable"):
            start, end = free[i]
            if chance[i] < self.threshold:
                break
            # Those added so far don't overlap, so only the neighbours matter.
            place = bisect.bisect(added, ("other", start, end))
            if not any(s < end and start < e for _, s, e in added[max(0, place - 1):place + 1]):
                added.insert(place, ("other", start, end))
        return base, sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))


def _around(spans: list[Span], start: int, end: int) -> list[Span]:
    """The spans that may overlap a candidate; they are sorted by start and a few may nest."""
    low, high = 0, len(spans)
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if spans[middle][1] < end else (low, middle)
    return spans[max(0, low - 8):low]


def fit(df: DataFrame, max_documents: int = 10_000, precision: float = 0.98) -> SpanModel:
    """Learn the trees from ``doc_id`` and ``text`` of about ``max_documents`` documents, picked by a hash.

    Spans found by rule are examples of personal data, as they are and in other
    forms. Counterexamples are plain numbers in their places and the candidates
    that touch none of them, except those that may be personal data themselves.
    The threshold is the lowest at which ``precision`` of the picks in a held-out
    quarter are right, not counting what the patterns find anyway; if there is
    none, nothing is added to the patterns.
    """
    df = df.where("text is not null")
    share = min(1.0, max_documents / max(1, df.count()))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))

    def examples(batches):
        for batch in batches:
            rows = []
            for text, held in zip(batch["text"], batch["held"]):
                base = pattern_spans(text)
                exact = {(s, e) for _, s, e in base}
                for start, end in candidates(text):
                    if (start, end) in exact:
                        if not held:
                            rows.append((1.0, False, features(text, start, end)))
                    elif not (any(s < end and start < e for _, s, e in _around(base, start, end)) or _may_be_personal(text, start, end)):
                        rows.append((0.0, bool(held), features(text, start, end)))
                rows += [(label, bool(held), x) for label, x in _rewritten(text, base)]
            yield pd.DataFrame(rows, columns=["label", "held", "x"])

    seen = (df.where(picked < int(share * 1_000_000)).select("text", (picked % 4 == 0).alias("held"))
            .mapInPandas(examples, "label double, held boolean, x array<double>").toPandas())
    if not len(seen):
        return SpanModel(BoostedTrees(0.0, []), 2.0)
    x, y, held = np.array(seen["x"].tolist()), seen["label"].to_numpy(), seen["held"].to_numpy(bool)
    trees = fit_trees(x[~held], y[~held])
    chance = trees.probability(x[held])
    order = np.argsort(-chance)
    right = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return SpanModel(trees, float(max(0.5, chance[order][good[-1]])) if len(good) and right[good[-1]] else 2.0)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find(df: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``personal``: ``base`` (spans found by pattern) and ``spans`` (all), as kind, start and end.

    Positions are code points, ends exclusive. Null and empty texts have none. A column ``personal`` is replaced.
    """
    one = "array<struct<kind: string, start: int, end: int>>"

    @F.arrow_udf(f"struct<base: {one}, spans: {one}>")
    def run(texts: pa.Array) -> pa.Array:
        found = [model.spans(t) for t in texts.to_pylist()]
        rows = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in side]
                for side in (zip(*found) if found else ((), ()))]
        return pa.StructArray.from_arrays([pa.array(side, _SPANS) for side in rows], ["base", "spans"])

    return df.withColumn("personal", run(F.col(f"`{text}`")))


def redact(df: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Replace every span in ``text`` by its kind in brackets. Overlapping spans become one, named by the first."""

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            parts, at = [], 0
            for kind, start, end in model.spans(value)[1]:
                if start >= at:
                    parts += [value[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            out.append("".join(parts) + value[at:] if parts else value)
        return pa.array(out, pa.string())

    return df.withColumn(text, run(F.col(f"`{text}`")))
