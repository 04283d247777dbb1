"""Quality rules in a ledger: every rule is evaluated once, and policies are applied to its stored outcome.

The ledger has one row per document, with what was measured and one bit for each
rule that the document fails. A policy is a named set of rules, so that a new or
an older policy, or a policy without one of its rules, is judged from the bits
alone. Texts are read once; nothing is shuffled but counts of equal bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Rules in order of their bits, as conditions on the measurements. New rules go to the end, so that stored bits keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "copied_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "exclamations": "10 * n_exclamations > n_words",
}

#: Which rules reject a document, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three which the list holds twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("window"), i.alias("place")))
    # In order, equal windows are neighbours; a word counts up to the start of the next repeated window.
    repeated = lambda ordered: F.sort_array(F.transform(F.filter(ordered, lambda w, i: (
        (w["window"] == F.get(ordered, i - 1)["window"]) | (w["window"] == F.get(ordered, i + 1)["window"]))), lambda w: w["place"]))
    covered = lambda places: F.aggregate(
        F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return F.when(F.size(words) >= 3, _let(_let(F.sort_array(windows), repeated), covered)).otherwise(0)


def measure(text: str = "text") -> Column:
    """What the rules need to know of a text, as a struct of whole numbers; a null text measures 0 throughout."""
    text = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    words = _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    lines = _let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda l: F.struct(
        F.size(l).alias("n"), (F.size(l) - F.size(F.array_distinct(l))).alias("copied")))
    found = _let(F.struct(words.alias("words"), lines.alias("lines")), lambda f: F.struct(
        f["words"]["n"].alias("n_words"), f["words"]["repeated"].alias("n_repeat_words"),
        f["lines"]["n"].alias("n_lines"), f["lines"]["copied"].alias("n_dup_lines"),
        (F.length(text) - count(r"[\x20\x09-\x0D]")).alias("word_chars"), count("[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"), count("!").alias("n_exclamations")))
    return found.cast("struct<n_words:long,n_repeat_words:long,n_lines:long,n_dup_lines:long,"
                      "word_chars:long,n_symbols:long,n_capitals:long,n_exclamations:long>")


def ledger(df: DataFrame) -> DataFrame:
    """The ledger of documents ``doc_id``, ``text``: ``doc_id``, the measurements and ``failed``, the bits of all failed rules.

    One row per input row, repeats and null ids included. Other columns are ignored.
    """
    # Behind a generator, each measurement is taken once, whatever reads it.
    measured = df.select("doc_id", F.explode(F.array(measure())).alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << place)).otherwise(0) for place, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def mask(rules) -> int:
    """The bits of named rules."""
    places = {name: place for place, name in enumerate(RULES)}
    return sum(1 << places[name] for name in set(rules))


def rejected(policy: str) -> Column:
    """Whether a document of the ledger fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablations(stored: DataFrame, policy: str) -> DataFrame:
    """Per ``rule`` of a policy: documents it rejects (``rejects``), and those that would stay without it (``alone``).

    Documents are counted by their bits first, so only one row per combination of failed rules is looked at.
    """
    combinations = (stored.groupBy(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits"))
                    .agg(F.count("*").alias("documents")))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).cast("long").alias("bit")) for name in POLICIES[policy]))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    counted = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))
    return (combinations.select("bits", "documents", F.inline(rules)).groupBy("rule")
            .agg(counted(hit).alias("rejects"), counted(F.col("bits") == F.col("bit")).alias("alone")))
