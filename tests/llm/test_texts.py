"""Operators on single texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from botsift.llm.recent import Recent
from botsift.llm import chat_format, personal_data, sentencepiece_codec, token_counts, toxicity, url_filter
from botsift.llm.boosting import fit_trees

ODD = ["", " ", "  ", "   a", " a b  ", "▁x▁▁y", "a\nb\t c", "<0x0A></s><s><unk>", "é中文🙂 𝔘", "\x00a", "a" * 3000,
       " " * 999 + "ü", "x<|endoftext|>y", "don't I'LL", "\u0085½²", "1  2   3    4"]


def odd_texts(alphabet: str, n: int) -> list[str]:
    rng = random.Random(3)
    return ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 50))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = list(enumerate([None, *odd_texts("  ▁aethe inouü\n12é.,AB't\r🙂", 3000)]))
    return spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, ids string").repartition(4)


def test_pieces_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    done = sentencepiece_codec.decode(sentencepiece_codec.encode(texts, path), path)
    for row in done.collect():
        want = library.encode(row.text or "", add_eos=True)
        assert row.ids == want and row.decoded == library.decode(want)
    assert sentencepiece_codec.encode(texts.limit(0), path).count() == 0


def test_each_run_of_letters_is_encoded_once(monkeypatch):
    codec = sentencepiece_codec.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    seen, encode = [], codec._encode_word
    monkeypatch.setattr(codec, "_encode_word", lambda word: seen.append(word) or encode(word))
    lines = pa.array(["haus haus. haus, haus.\nhaus", "haus\nhaus haus."])
    ids = codec.encode(lines)
    assert sorted(seen) == sorted(["▁haus", ".", ",", ".\n", "haus", "\n"])
    # The steps of the automaton may be forgotten at any time.
    monkeypatch.setattr(sentencepiece_codec, "STEPS", 0)
    codec.words.forget()
    assert codec.encode(lines).equals(ids)


def test_token_counts_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(texts, path).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False))


def test_patterns_equal_plain_expressions():
    """The linear-time search finds what the plain expressions find."""
    plain = {"email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
             "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")}
    for text in odd_texts("ab1@.-+2 %(", 40_000):
        want = [("email", *m.span()) for m in plain["email"].finditer(text)]
        want += [("ip", *m.span()) for m in plain["ip"].finditer(text) if all(int(p) < 256 for p in m.group().split("."))]
        got = [s for s in personal_data.pattern_spans(text) if s[0] in plain]
        assert sorted(got) == sorted(want), text


def test_personal_data_is_found_and_redacted(spark):
    text = "mail a.b@c.example or +1 (212) 555-0100, card 4111 1111 1111 1111, not 4111 1111 1111 1112, host 10.0.0.300"
    docs = spark.createDataFrame([(i, text if i % 2 else "nothing 12 here") for i in range(60)] + [(61, None), (62, "")], "doc_id long, text string")
    model = personal_data.fit(docs)
    found = {r.doc_id: [s.kind for s in r.personal.base] for r in personal_data.find(docs, model).collect()}
    assert found[1] == ["email", "phone", "card"] and found[2] == found[61] == found[62] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert clean[1].startswith("mail [EMAIL] or [PHONE], card [CARD], not ") and clean[0] == "nothing 12 here" and clean[61] is None
    assert personal_data.find(docs.limit(0), personal_data.fit(docs.limit(0))).count() == 0


def test_personal_data_in_other_forms_is_found(spark):
    """Forms that no pattern finds are learnt from those that it does. All numbers and addresses are made up for the test."""
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    words = "then we saw the other side of a long road and went home".split()

    def card():
        start = "4" + digits(14)
        return next(start + d for d in "0123456789" if personal_data._luhn(start + d))

    def text(span):
        return " ".join(rng.choices(words, k=8) + [span] + rng.choices(words, k=8))

    known = [lambda: f"+1 ({digits(3)}) 555-{digits(4)}", card, lambda: f"anna.{digits(2)}@mail{digits(1)}.example.com",
             lambda: digits(16), lambda: f"version {digits(1)}.{digits(1)}"]
    docs = spark.createDataFrame([(i, text(known[i % 5]())) for i in range(3000)], "doc_id long, text string")
    model = personal_data.fit(docs)
    planted = [f"0{rng.randint(20, 99)} {digits(4)} {digits(4)}" for _ in range(40)]
    planted += [f"({rng.randint(200, 999)}) 555-{digits(4)}" for _ in range(40)]
    planted += [".".join(re.findall("....", card())) for _ in range(40)]
    planted += [f"{name} [at] mail.example.com" for name in ("anna", "bo.li", "kim7")]
    assert not any(personal_data.pattern_spans(text(p)) for p in planted)
    found = [any(t[s:e] == p for _, s, e in model.spans(t)[1]) for p in planted for t in [text(p)]]
    assert sum(found) / len(found) > 0.9
    plain = [f"20{rng.randint(10, 29)}-0{rng.randint(1, 9)}-1{digits(1)}" for _ in range(40)] + [f"{digits(4)}.{digits(2)}" for _ in range(40)]
    assert sum(bool(model.spans(text(p))[1]) for p in plain) <= 2


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def brute_segments(scores):
    """The definition: take the best segment (shortest, then first), and go on to its left and right."""
    best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    i, j = best[3], best[4]
    return brute_segments(scores[:i]) + [(i, j)] + [(a + j, b + j) for a, b in brute_segments(scores[j:])]


def test_segments_are_the_maximal_ones():
    rng = np.random.default_rng(1)
    for _ in range(300):
        scores = rng.normal(-0.3, 1, rng.integers(0, 14))  # no ties
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == brute_segments(list(scores))


def test_toxic_documents_score_high_on_held_out_texts(spark):
    rng = random.Random(5)
    words = [a + b for a in "ba co di fu ge".split() for b in "lin mor tas ver".split()]
    insults = ["gragnak", "gragnir", "gragnos", "blurfo"]  # invented words

    def text(toxic):
        body = rng.choices(words, k=60)
        return " ".join(body[:30] + (rng.choices(insults, k=3) if toxic else []) + body[30:])

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 900"))
    got = toxicity.score(docs.where("doc_id >= 900"), model).select("toxic", "toxicity.score", "toxicity.passages", "text").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in got) / len(got) > 0.98
    passage = next(r for r in got if r.toxic)
    assert any(w in passage.text[passage.passages[0].start:passage.passages[0].end] for w in insults)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "gragnus " * 5000)], "doc_id long, text string")
    low, empty, long = (r.toxicity.score for r in toxicity.score(odd, model).orderBy("doc_id").collect())
    assert low == empty < 0.5 < long <= 1
    assert toxicity.fit(docs, docs.limit(0)).scores == {}


def test_roles_are_recovered_without_some_markers(spark):
    lines = [("User: how do I %d?", "user"), ("Assistant: do this, then that", "assistant")] * 2
    known = [(line % i if "%" in line else line, role, True, lines[k - 1][1] if k else None) for i in range(50) for k, (line, role) in enumerate(lines)]
    known += [("and more of it", role, False, role) for role in ("user", "assistant")] * 60
    known += [("something without a marker", "assistant", True, "user")] * 3
    model = chat_format.fit(spark.createDataFrame(known, "line string, role string, opens boolean, previous string"))
    assert chat_format.turns_of("Human: hi?\nmore?\n\n### Assistant\nyes\nQ: ok?", model) == [
        ("user", "hi?\nmore?"), ("assistant", "yes"), ("user", "ok?")]
    chats = spark.createDataFrame([(1, None), (2, " \n"), (3, "User: a?\nAssistant: b")], "conv_id long, transcript string")
    got = {r.conv_id: r.rendered for r in chat_format.format_chats(chats, model).collect()}
    assert got == {1: "", 2: "", 3: "<|user|>\na?<|end|>\n<|assistant|>\nb<|end|>"}


def test_a_marker_inside_a_turn_is_text(spark):
    """Chat lines made up for the test: a reply has a line that looks like a marker."""
    lines = [("User: what is it?", "user", True, None), ("Assistant: let me see", "assistant", True, "user"),
             ("Answer: 42", "assistant", False, "assistant")] * 50
    model = chat_format.fit(spark.createDataFrame(lines, "line string, role string, opens boolean, previous string"))
    assert chat_format.turns_of("User: what is it?\nAssistant: let me see\nAnswer: 42", model) == [
        ("user", "what is it?"), ("assistant", "let me see\nAnswer: 42")]


def test_candidates_are_the_words_with_digits_or_at_signs():
    """Random made-up texts against a pattern that takes quadratic time on long words."""
    plain, rng = re.compile(r"[^\s,;]*[0-9@][^\s,;]*"), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("ab1@ ,;.-", k=rng.randrange(30)))
        assert [m.span() for m in personal_data._CANDIDATES[0].finditer(text)] == [m.span() for m in plain.finditer(text)]


def test_long_words_and_urls_take_seconds(spark):
    started = time.monotonic()
    for text in ("a" * 1_000_000, "a1" * 200_000, "1" * 200_000, "a@" * 100_000, "1.2." * 50_000):
        personal_data.candidates(text), personal_data.pattern_spans(text)
    assert time.monotonic() - started < 10
    urls = [f"http://spam{i}.net/buy" for i in range(30)] + [f"http://lib{i}.org/fr/book" for i in range(30)] + ["http://x.com/" + "ab" * 100_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert url_filter.judge_urls(pages, {"net/": "block", "org/fr/": "allow"}).count() == 61
    assert time.monotonic() - started < 60


def test_a_finished_step_holds_no_words():
    first, second = Recent(len, 1), Recent(str.upper, 1)
    assert first["one"] == 3 and second["two"] == "TWO"
    assert not first and not first.older and first["one"] == 3
