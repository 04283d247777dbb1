"""Bot rule sets and their compilation to Spark columns.

A rule set is ordered data: ``(field, family, pattern)`` triples, where
``field`` is ``"ua"`` (the lower-cased user agent) or ``"ref"`` (the
lower-cased referer). The first rule whose pattern is found anywhere in its
field names the row's family; a row no rule matches gets NULL.

Patterns are RE2-style and are rewritten for Java by
:func:`botsift.functions.regex.to_java`, so ``\\b`` is an ASCII word
boundary and ``\\s`` excludes the vertical tab, whatever Spark's engine
would do on its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsift.functions.regex import required_literals, to_java


@dataclass(frozen=True)
class Rule:
    field: str
    family: str
    pattern: str


def _rules(rows: list[tuple[str, str, str]]) -> tuple[Rule, ...]:
    return tuple(Rule(field, family, pattern) for field, family, pattern in rows)


# The 26 rules of the full bot report, in priority order (first match wins).
# Word boundaries are ASCII boundaries. Where a rule is an alternation
# without parentheses, only its first and last branch are bounded.
FULL_RULES = _rules([
    ("ua", "google-read-aloud", r"google-read[- ]?aloud"),
    ("ua", "tts-reader", r"read[- ]?aloud|speechify"),
    ("ref", "google-translation/proxy", r"translate\.google|translate\.goog|googleweblight|webcache\.googleusercontent"),
    ("ref", "microsoft-translation/proxy", r"translatetheweb\.com|translate\.bing\.com"),
    ("ua", "googlebot", r"\bgooglebot\b"),
    ("ua", "bingbot", r"\bbingbot\b"),
    ("ua", "bingpreview", r"\bbingpreview\b"),
    ("ua", "duckduckbot", r"\bduckduckbot\b"),
    ("ua", "yandexbot", r"\byandex(bot)?\b"),
    ("ua", "ahrefs", r"\bahrefs\b"),
    ("ua", "semrush", r"\bsemrush\b"),
    ("ua", "mj12bot", r"\bmj12\b"),
    ("ua", "petalbot", r"\bpetalbot\b"),
    ("ua", "screaming-frog", r"screaming\s?frog"),
    ("ua", "applebot", r"\bapplebot\b"),
    ("ua", "phantomjs", r"\bphantomjs\b"),
    ("ua", "headlesschrome", r"\bheadlesschrome\b"),
    ("ua", "headless-automation", r"\bpuppeteer|playwright\b"),
    ("ua", "python-http", r"\bpython-requests|aiohttp|urllib\b"),
    ("ua", "okhttp", r"\bokhttp\b"),
    ("ua", "node-http", r"\bnode\.js|axios\b"),
    ("ua", "httpclient", r"\bhttpclient|libwww\b"),
    ("ua", "curl", r"\bcurl\b"),
    ("ua", "wget", r"\bwget\b"),
    ("ua", "go-http-client", r"\bgo-http-client\b"),
    ("ua", "other-bot-generic", r"\b(bot|crawl|spider|slurp|crawler|scrap(e|er)|fetch)\b"),
])

# The 18 rules of the compact bot report, in priority order. Names match as
# plain substrings; only the catch-all is word-bounded.
COMPACT_RULES = _rules([
    ("ua", "google-read-aloud", r"google-read[- ]?aloud"),
    ("ref", "google-translation/proxy", r"translate\.google|translate\.goog|googleweblight|webcache\.googleusercontent"),
    ("ua", "googlebot", r"googlebot"),
    ("ua", "bingbot", r"bingbot"),
    ("ua", "bingpreview", r"bingpreview"),
    ("ua", "duckduckbot", r"duckduckbot"),
    ("ua", "yandexbot", r"yandexbot"),
    ("ua", "ahrefs", r"ahrefs"),
    ("ua", "semrush", r"semrush"),
    ("ua", "mj12bot", r"mj12"),
    ("ua", "petalbot", r"petalbot"),
    ("ua", "screaming-frog", r"screaming\s?frog"),
    ("ua", "python-requests", r"python-requests"),
    ("ua", "curl", r"curl"),
    ("ua", "httpclient", r"httpclient"),
    ("ua", "phantomjs", r"phantomjs"),
    ("ua", "headlesschrome", r"headlesschrome"),
    ("ua", "other-bot-generic", r"\b(bot|crawl|spider|slurp|crawler)\b"),
])

# Likely-bot user agents for the flat report: named crawlers and tools, or a
# generic bot word, both as unbounded substrings.
FLAT_NAMED = r"petalbot|headlesschrome|google-read[- ]?aloud|phantomjs|ahrefs|semrush|mj12"
FLAT_GENERIC = r"bot|crawl|spider|slurp|crawler|scrap(e|er)|fetch"

# The edge request handler's user-agent tests, any of which marks a bot.
REQUEST_UA_PATTERNS = (
    r"(^|[^a-z])petalbot([^a-z]|$)",
    r"headlesschrome",
    r"google-read[- ]?aloud",
    r"phantomjs",
    r"(ahrefs|semrush|mj12)",
    r"\b(bot|crawl|spider|slurp|crawler|scrap(e|er)|fetch)\b",
)

# The edge request handler's referer test: translation and cache proxies.
REQUEST_REF_PATTERN = (
    r"translate\.google|translate\.goog|googleweblight|webcache\.googleusercontent"
    r"|translatetheweb\.com|translate\.bing\.com"
)

# Literal substrings of the header-only firewall rule for the experiment script.
FIREWALL_UA_SUBSTRINGS = ("petalbot", "headlesschrome", "google-read-aloud")
FIREWALL_REF_SUBSTRINGS = (
    "translate.google",
    "googleweblight",
    "webcache.googleusercontent",
    "translatetheweb.com",
    "translate.bing.com",
)

PROFILES = {"full": FULL_RULES, "compact": COMPACT_RULES}


def literal_boundaries(rules: tuple[Rule, ...]) -> tuple[Rule, ...]:
    """Return ``rules`` with each ``\\b`` taken as a literal backspace byte.

    Some published copies of the full rule list carry a raw 0x08 byte where
    a word boundary was meant. This keeps parity with such a copy: those
    patterns then only match a user agent that contains the byte.
    """
    return tuple(Rule(r.field, r.family, r.pattern.replace(r"\b", "\x08")) for r in rules)


def matches(column: Column, pattern: str, case_insensitive: bool = False) -> Column:
    """Unanchored RE2-semantics test of ``pattern`` against ``column``."""
    java = to_java(pattern)
    if case_insensitive:
        java = "(?i)" + java
    return column.rlike(java)


def first_match(rules, ua: Column, ref: Column, value=lambda rule, i: rule.family) -> Column:
    """CASE expression giving ``value(rule, i)`` of the first matching rule, else NULL."""
    fields = {"ua": ua, "ref": ref}
    expr = None
    for i, rule in enumerate(rules):
        cond = matches(fields[rule.field], rule.pattern)
        literals = required_literals(rule.pattern)
        if literals:
            cond = any_contains(fields[rule.field], literals) & cond
        out = F.lit(value(rule, i))
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return expr if expr is not None else F.lit(None).cast("string")


def any_contains(column: Column, needles) -> Column:
    """True when ``column`` contains any of the literal ``needles``."""
    return reduce(lambda a, b: a | b, [column.contains(n) for n in needles])
