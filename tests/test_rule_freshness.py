"""Hits per edge rule, for the stored list and for one of thousands of made-up rules, against trying each rule in turn."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from botsift.jobs import edge as jobs
from botsift.operators import traffic
from botsift.plans import edge
from conftest import data_dir


def _in_turn(rows, rules):
    """Hits and last hit per rule id; ``rules`` are (priority, id, field, pattern) of enabled rules."""
    ordered = [(i, f, re.compile(p, re.I | re.A)) for _, i, f, p in sorted(rules)]
    found, known = {}, {}
    for row in rows:
        key = (row.ua, row.ref)
        if key not in known:
            known[key] = next((i for i, f, p in ordered if p.search(row.ua if f == "ua" else row.ref)), None)
        if known[key] is not None:
            hits, last = found.get(known[key], (0, row.last))
            found[known[key]] = hits + row.n, max(last, row.last)
    return found


def _headers(df):
    return df.groupBy("ua", "ref").agg(F.count("*").alias("n"), F.max("ts").alias("last")).collect()


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("long_list", [100, 0])
def test_stored_rules(spark, monkeypatch, root_name, long_list):
    monkeypatch.setattr(edge, "LONG_LIST", long_list)
    root = data_dir(root_name)
    rules = [r for r in spark.read.parquet(f"{root}/ua_rules.parquet").collect()]
    rows = _headers(traffic.union_sources(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("decisions", "tracked_events"))))
    wanted = _in_turn(rows, [(r.priority, r.rule_id, r.field, r.pattern) for r in rules if r.enabled])
    got = {r.rule_id: r for r in jobs.rule_freshness(spark, root).collect()}
    assert {i: (r.hits, r.last_hit) for i, r in got.items() if r.hits} == wanted
    assert got.keys() == {r.rule_id for r in rules} and all(r.stale for i, r in got.items() if i not in wanted)


def test_thousands_of_rules(spark):
    made = random.Random(7)
    word = lambda: "".join(made.choices("abcdef", k=made.randrange(2, 6)))
    forms = [r"\b{}\b", "{}", "{}[0-9]+", "({}|x{}y)", "{}/?$", "^{}", "{}.*z", "[{}]{{4}}q"]
    rules = [(made.randrange(9000), i, made.choice(["ua", "ua", "ref"]), made.choice(forms).format(*[word()] * 2)) for i in range(5000)]
    table = spark.createDataFrame([(p, i, f, pattern, "family", True) for p, i, f, pattern in rules],
                                  "priority int, rule_id long, field string, pattern string, family string, enabled boolean")
    headers = [(" ".join(word() + made.choice(["", "7", "/"]) for _ in range(made.randrange(4))), word(), i) for i in range(400)]
    rows = spark.createDataFrame(headers + headers[:50], "ua string, ref string, ts long")
    assert {r.rule_id: (r.hits, r.last_hit) for r in edge.rule_hits(rows, table).collect()} == _in_turn(_headers(rows), rules)
