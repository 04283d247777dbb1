"""Quality rules against a direct calculation. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from botsift.llm import quality_rules


def _measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), len(repeated), len(lines), len(lines) - len(set(lines)), sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)), sum(c.isupper() for c in text), text.count("!"))


def test_measurements_and_bits(spark):
    made = random.Random(4)
    texts = [None, "", " \n\t ", "one", "a b", "a a a", "a a a a", "x y z x y z x", "ab c ab c ab c", "a b\na b\n\n a b\r\na b", "Ünï # |! ç \U0001F600 x",
             "long " * 30_000, "w" * 200_000]
    texts += [" ".join(made.choice("abcdE!#") for _ in range(made.randrange(120))) for _ in range(60)]
    texts += ["\n".join(made.choice(["one line", "one line ", "other!", " "]) for _ in range(made.randrange(9))) for _ in range(20)]
    rows = spark.createDataFrame([(i % 70, t, "its own") for i, t in enumerate(texts)], "doc_id long, text string, failed string")
    got = quality_rules.ledger(rows).toPandas()
    names = ["n_words", "n_repeat_words", "n_lines", "n_dup_lines", "word_chars", "n_symbols", "n_capitals", "n_exclamations"]
    wanted = sorted((i % 70, *_measured(t)) for i, t in enumerate(texts))
    assert sorted(got[["doc_id", *names]].itertuples(index=False, name=None)) == wanted
    for row in got.itertuples():
        values = {name: getattr(row, name) for name in names}
        assert row.failed == sum(1 << place for place, rule in enumerate(quality_rules.RULES.values()) if eval(rule, {}, values))


def test_policies_and_ablations(spark):
    few, repeated, symbols = (quality_rules.mask([rule]) for rule in ("few_words", "repeated_words", "symbols"))
    stored = spark.createDataFrame([(0,), (few,), (few,), (few | repeated,), (symbols,), (symbols | few,)], "failed long")
    assert stored.where(quality_rules.rejected("base")).count() == 4
    assert stored.where(quality_rules.rejected("v1")).count() == 5
    found = {row["rule"]: (row["rejects"], row["alone"]) for row in quality_rules.ablations(stored, "v1").collect()}
    assert found["few_words"] == (4, 2) and found["repeated_words"] == (1, 0) and found["symbols"] == (2, 1)
    base = {row["rule"]: (row["rejects"], row["alone"]) for row in quality_rules.ablations(stored, "base").collect()}
    assert base == {"few_words": (4, 3), "repeated_words": (1, 0)}


def test_no_documents(spark):
    empty = quality_rules.ledger(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0 and quality_rules.ablations(empty, "v1").count() == 0
