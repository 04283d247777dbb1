"""URL filter: host rules first, and a ratio of two character models for all other URLs.

The rules split the URLs they fit into rejected and accepted ones. From each
group a Markov model of variable order learns how its URLs are spelled: the
chance of a character after the longest context seen, mixed with those after
shorter ones. A URL that no rule fits is judged by the mean difference of its
log-likelihoods per character, against a threshold set between the two groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from botsift import tables

ORDER = 5
#: Weight of the shorter context's estimate, in observations.
STRENGTH = 2.0
START, END = "\u0002", "\u0003"


def parts(url: str) -> tuple[Column, Column, Column]:
    """What follows the first ``://``, and the host (A-Z lower-cased) and path in it; empty without one."""
    at = F.instr(F.col(url), "://")
    rest = F.coalesce(F.when(at > 0, F.substr(F.col(url), at + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return rest, host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def _fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a domain above it and starts ``path``."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, path = rule.partition("/")
        same = (F.col("host") == domain) | F.col("host").endswith("." + domain)
        fits.append(F.when(same & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _grams(df: DataFrame, text: str) -> DataFrame:
    """One row per character of ``text`` and its end: the character behind its ``ORDER`` predecessors."""
    padded = F.concat(F.lit(START * ORDER), F.col(text), F.lit(END))
    # Cut into characters once, so that long texts take linear time.
    characters = F.array(F.regexp_extract_all(padded, F.lit("(?s)."), F.lit(0)))
    grams = F.transform(characters, lambda c: F.transform(
        F.sequence(F.lit(0), F.length(text)), lambda i: F.concat(*(c[i + k] for k in range(ORDER + 1)))))[0]
    return df.withColumn("gram", F.explode(grams))


def _log_ratios(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """log P(character | context) under the rejected model less that under the accepted one, per distinct gram."""
    groups = ("block", "allow")
    scored = grams.select("gram").distinct()
    for group in groups:
        scored = scored.withColumn(f"p_{group}", F.lit(1 / 256))
    for order in range(ORDER + 1):
        tail = F.substring("gram", ORDER + 1 - order, order + 1)
        seen = counts.groupBy(tail.alias("tail")).agg(*(F.sum(g).alias(f"n_{g}") for g in groups))
        context = counts.groupBy(F.substring("gram", ORDER + 1 - order, order).alias("context")).agg(
            *(F.sum(g).alias(f"of_{g}") for g in groups))
        scored = (scored.withColumn("tail", tail).withColumn("context", F.substring("gram", ORDER + 1 - order, order))
                  .join(seen, "tail", "left").join(context, "context", "left"))
        for g in groups:
            count, total = (F.coalesce(F.col(c), F.lit(0)) for c in (f"n_{g}", f"of_{g}"))
            scored = scored.withColumn(f"p_{g}", (count + STRENGTH * F.col(f"p_{g}")) / (total + STRENGTH))
        scored = scored.select("gram", *(f"p_{g}" for g in groups))
    return scored.select("gram", (F.ln("p_block") - F.ln("p_allow")).alias("ratio"))


def judge_urls(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block every page by its ``url``.

    ``rules`` maps ``domain/path`` prefixes to ``allow`` or ``block``. Takes
    ``page_id`` and ``url`` and returns one row per input row: ``page_id``,
    ``host``, ``path``, ``rule`` (the longest that fits, else null), ``verdict``
    and ``score`` (log-likelihood ratio per character; positive: more like
    rejected URLs). Null URLs and those without ``://`` are empty: no rule fits
    them. If the rules give no examples of one kind, all other URLs are allowed.
    """
    rest, host, path = parts("url")
    pages = df.select("page_id", rest.alias("rest"), F.md5(rest).alias("url_id"), host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", _fitting_rule(rules))
    decided = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    pages = tables.materialize(pages.withColumn("decided", decided), "pages")
    counts = tables.materialize(
        _grams(pages.where("decided is not null").select("decided", "rest"), "rest").groupBy("gram")
        .agg(*(F.count_if(F.col("decided") == g).alias(g) for g in ("block", "allow"))), "grams")
    # A URL's digest stands for it, as its text would be repeated with every character.
    spelled = _grams(pages.select("url_id", "rest").distinct(), "rest").select("url_id", "gram")
    ratios = tables.materialize(_log_ratios(spelled, counts), "ratios")
    scores = tables.materialize(spelled.join(ratios, "gram").groupBy("url_id").agg(F.avg("ratio").alias("score")), "scores")
    scored = pages.join(scores, "url_id")
    known = {r["decided"]: r for r in scored.where("decided is not null").groupBy("decided").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    verdict = F.lit("allow")
    if len(known) == 2:
        # As many spreads from the mean of one group as from that of the other.
        b, a = known["block"], known["allow"]
        spread = (b["spread"] + a["spread"]) or 1.0
        between = (b["mean"] * a["spread"] + a["mean"] * b["spread"]) / spread if b["spread"] + a["spread"] else (b["mean"] + a["mean"]) / 2
        verdict = F.when(F.col("score") > between, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("decided", verdict).alias("verdict"), "score")
