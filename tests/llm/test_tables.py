"""Operators that compare or weigh rows, against brute force. All rows are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from botsift.llm import exact_topk, ngram_join, source_mix, url_filter, vector_dedup
from botsift.llm.blocks import drop_listed, keep_listed
from botsift.llm.components import connected_components


def components(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (300, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components(range(301), [x for x in links if None not in x])
    assert got == {n: c for n, c in want.items() if n != c}


@pytest.mark.parametrize("leaf", [3, 2000])
def test_similar_groups_equal_brute_force(spark, leaf):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(30)]
    for base in texts[:12]:
        for edits in range(4):
            changed = base.split()
            for at in rng.integers(0, len(changed), edits):
                changed[at] = "EDIT"
            texts.append("\t".join(changed).upper())
    texts += [None, "", " \n", "a b", "A  b", "b a", texts[0], "x " * 20_000]
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    want = components(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, leaf=leaf).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    if leaf == 3:
        assert ngram_join.similar_groups(docs.limit(0)).count() == 0
        odd = ngram_join.similar_groups(docs.limit(3).union(docs.limit(3)).union(spark.createDataFrame([(None, "a b", "")], docs.schema)))
        assert sorted((r.doc_id is None, r.component_id is None) for r in odd.collect()) == [(False, False)] * 6 + [(True, True)]


def test_shingles_of_all_documents_are_counted(spark):
    docs = spark.range(9000).select(F.when(F.col("id") % 3 == 0, "one two three four five").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    counts = ngram_join.shingle_counts(docs, 5)
    common = ngram_join.shingles("one two three four five")[0] & (ngram_join.COUNTERS - 1)
    assert counts.sum() == 9000 and 3000 <= counts[common] < 3010


def test_first_shingles_are_dealt_by_short_keys(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i * k}" for k in range(100))) for i in range(20)], "doc_id long, text string")
    keys = ngram_join._sets(docs, ngram_join.shingle_counts(docs, 5), 5, 75).select(F.explode("first").alias("key"))
    least, most = keys.agg(F.min("key"), F.max("key")).first()
    assert 0 <= least < most < 2**ngram_join.KEY_BITS <= 2**40


def test_one_row_of_each_group_of_copies_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "a"), (2, long + " end", "a"), (3, "another text", "b"), (4, None, "b"), (5, None, "b")]
    columns = "doc_id long, text string, source string"
    keep = lambda rows: sorted(((r.doc_id or 0, r.text or "", r.source) for r in corpus_pipeline.remove_near_copies(
        spark, spark.createDataFrame(rows, columns), "").collect()))
    want = [(1, long, "a"), (3, "another text", "b"), (4, "", "b"), (5, "", "b")]
    assert keep(rows) == keep(rows + rows) == want
    nameless = [(None, "no id here", "c"), (None, "no id here", "c"), (None, long, "a"), (None, "start " + long, "a")]
    assert keep(rows + nameless) == [(0, "no id here", "c"), *want]
    assert [t for _, t, _ in keep(rows + [(3, "same id but a different text", "b")])] == [long, "another text", "same id but a different text", "", ""]


def vectors(spark):
    rng = np.random.default_rng(2)
    rows = list(rng.normal(size=(60, 16)))
    rows += [v + rng.normal(size=16) * s for v in rows[:10] for s in (0.05, 0.2, 0.3)] + rows[:5] + [v * 1e200 for v in rows[5:8]]
    ids = [(i, v.tolist()) for i, v in enumerate(rows)]
    bad = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, None]), (905, [float("inf"), 1.0])]
    return ids, bad, spark.createDataFrame(ids + bad, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("leaf", [4, 2000])
def test_near_duplicate_vectors_equal_brute_force(spark, leaf):
    good, bad, table = vectors(spark)
    unit = np.array([np.array(v) / np.abs(v).max() for _, v in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    want = components(range(len(good)), zip(*np.nonzero(near)))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicates(table, leaf=leaf).collect()}
    assert got == {i: (int(near[i].sum()) - 1, want[i], want[i] == i) for i, _ in good} | {i: (0, i, True) for i, _ in bad}
    assert vector_dedup.near_duplicates(table.limit(0)).count() == 0


def test_top_k_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "CANDIDATES", 17)
    monkeypatch.setattr(exact_topk, "QUERIES", 5)
    rng = np.random.default_rng(6)
    rows = rng.integers(-2, 3, (90, 6))  # many ties
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(990, None), (None, [1])], "vec_id long, weights array<long>")
    got = exact_topk.top_k(table.where("vec_id % 4 = 0"), table, 7).collect()
    want = []
    for q in range(0, 90, 4):
        best = sorted((-int(rows[q] @ r), i) for i, r in enumerate(rows) if i != q)[:7]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    few = spark.createDataFrame([(0, [1]), (1, [2, 5])], "vec_id long, weights array<long>")
    assert [tuple(r) for r in exact_topk.top_k(few, few).orderBy("query_id").collect()] == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert exact_topk.top_k(few.limit(0), few).count() == 0


def test_rows_with_one_id_are_matched_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "CANDIDATES", 2)
    rows = [(0, [3, 1]), (0, [3, 1]), (0, [1, 0]), (1, [2, 2])]
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    got = sorted(map(tuple, exact_topk.top_k(table.where("vec_id = 0"), table, 2).collect()))
    assert got == [(0, 1, 0, 3), (0, 1, 0, 10), (0, 1, 0, 10), (0, 2, 0, 3), (0, 2, 1, 8), (0, 2, 1, 8)]


def test_mix_meets_its_targets(spark):
    sizes = np.random.default_rng(8).integers(1, 80, 900)
    rows = [(i, "w " * int(n), [None, "a", "b", "é"][i % 4] if i % 3 else "hot") for i, n in enumerate(sizes)] + [(1000, None, "a"), (1001, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix(docs, [3, 1, 2]).toPandas().merge(docs.toPandas()[["doc_id", "source"]], on="doc_id")
    # Water level by bisection: sources in order a, b, hot, é, null weigh 3, 1, 2, 3, 1.
    weight = {"a": 3, "b": 1, "hot": 2, "é": 3, None: 1}
    total = {s: int(got[got.source.isna() if s is None else got.source == s]["size"].sum()) for s in weight}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * total[s], level * w) for s, w in weight.items()) < 1.5 * sum(total.values()) else (low, level)
    for s, w in weight.items():
        part = got[got.source.isna() if s is None else got.source == s]
        assert part.source_size.eq(total[s]).all() and np.allclose(part.target, min(2 * total[s], level * w))
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 80
    assert (got.taken == got["size"] * got.copies.where(got["size"] > 0, 0)).all() and got.copies.between(0, 2).all()
    assert source_mix.take_copies(docs, source_mix.mix(docs, [3, 1, 2])).count() == got.copies.sum()
    assert source_mix.mix(docs.limit(0), [3, 1, 2]).count() == 0


def test_a_mix_keeps_the_languages_in_balance(spark):
    # Made-up texts: source a is mostly German, b mostly English, so one rate per source would shift the languages.
    rows = [(i, "w " * (3 + i % 5), "ab"[i % 2], "de" if i % 10 in (0, 2, 4, 1, 3) else "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = source_mix.mix(docs, [3, 1], share=1.0).toPandas().merge(docs.toPandas()[["doc_id", "source", "lang"]], on="doc_id")
    assert all(abs(part.taken.sum() - part.target.iloc[0]) <= 8 for _, part in got.groupby("source"))
    wanted = got["size"][got.lang == "de"].sum() / got["size"].sum()
    one_rate = (got["size"] * got.target / got.source_size)[got.lang == "de"].sum() / got.target.groupby(got.source).first().sum()
    reached = got.taken[got.lang == "de"].sum() / got.taken.sum()
    assert abs(one_rate - wanted) > 0.04 and abs(reached - wanted) < 0.02


def test_balance_equals_a_direct_solution(spark):
    words, targets, shares = np.array([[800.0, 100, 50], [100, 700, 0], [30, 20, 10]]), np.array([700.0, 900, 120]), np.array([0.5, 0.45, 0.05])
    rows = spark.createDataFrame([(float(t), w.tolist()) for t, w in zip(targets, words)], "target double, words array<double>")
    tilt = source_mix.balance(rows.repartition(3), shares, 2)

    def gaps(x):  # the third source is taken twice
        taken = words * np.vstack([2 / (1 + np.exp(-x[:2, None] - x[2:])), [[2, 2, 2]]])
        return np.r_[taken.sum(axis=1)[:2] - targets[:2], taken.sum(axis=0) + source_mix.SLACK * 1720 * shares * x[2:] - 1720 * shares]

    x = np.zeros(5)
    for _ in range(200):  # small steps along slopes taken by differences
        slopes = np.array([gaps(x + d) - gaps(x - d) for d in 1e-5 * np.eye(5)]).T / 2e-5
        x = x - 0.3 * np.linalg.solve(slopes, gaps(x))
    assert np.abs(gaps(x)).max() < 1e-6 and np.allclose(x[2:], tilt, atol=1e-3)


def test_rates_are_found_by_sql_expressions_alone(spark):
    rows = spark.createDataFrame([(700.0, [800.0, 100.0]), (60.0, [20.0, 10.0])], "target double, words array<double>")
    found = rows.withColumn("rates", source_mix._rates([0.3, -0.2], 2))
    assert "Python" not in (plan := found._jdf.queryExecution().toString()) and "InPandas" not in plan
    first, second = found.orderBy(F.desc("target")).collect()
    assert np.isclose(np.dot(first["words"], first["rates"]), 700) and first["rates"][0] > first["rates"][1]
    assert second["rates"] == [2.0, 2.0]


def test_a_source_can_be_taken_many_times(spark):
    docs = spark.createDataFrame([(i, "a b c", "one") for i in range(20)], "doc_id long, text string, source string")
    taken = source_mix.mix(docs, [1], share=80.0, most=100).agg(F.sum("taken"), F.max("target")).first()
    assert tuple(taken) == (4800, 4800.0)


def test_urls_by_rule_and_by_spelling(spark):
    urls = ["HTTP://WWW.Site.NET/x", "http://site.net", "http://a.ok.net/en/1?q#f", "http://notnet/x", "no scheme", None, "http://b.org/fr/", "http://É.net/"]
    urls += [f"http://spam-deals{i}.net/buy" for i in range(60)] + [f"http://lib{i}.org/fr/book" for i in range(60)]
    urls += ["http://spam-deals7.com/buy", "http://lib8.com/fr/book"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"net/": "block", "ok.net/en/": "allow", "org/fr/": "allow"}
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert [tuple(got[i])[1:4] for i in range(8)] == [
        ("www.site.net", "/x", "net/"), ("site.net", "", None), ("a.ok.net", "/en/1", "ok.net/en/"), ("notnet", "/x", None),
        ("", "", None), ("", "", None), ("b.org", "/fr/", "org/fr/"), ("É.net", "/", "net/")]
    assert got[len(urls) - 2].verdict == "block" and got[len(urls) - 1].verdict == "allow" and got[2].verdict == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_listed_rows_are_kept_whatever_the_bitmap(spark):
    table = spark.range(5000).withColumnRenamed("id", "doc_id")
    listed = table.where("doc_id % 7 = 0")
    for bits in (2**25, 32768, 8):
        assert keep_listed(table, listed, "doc_id", bits).count() == 715
        assert drop_listed(table, listed, "doc_id", bits).where("doc_id % 7 != 0").count() == 5000 - 715


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    """Made-up documents with columns that the operators use as names of their own."""
    names = ["toxicity", "text_id", "first_seen", "mixed_copies", "copies", "component_id", "personal", "a.b"]
    rows = [(i, f"words of text {i} " * 9, "s", i, *(f"{n} {i}" for n in names)) for i in range(8)]
    columns = ["doc_id", "text", "source", "n_chars", *names]
    docs = spark.createDataFrame(rows + rows[:2], columns)
    spark.createDataFrame([(i, 0) for i in range(8)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == columns, name
        kept = {(r[0], *r[4:]) for r in found.collect()}
        assert kept and kept <= {(r[0], *r[4:]) for r in rows}, name
