"""The nine-row golden example of the family reports, exemplars and flat list."""

from __future__ import annotations

import datetime as dt

import pytest

from botsift.plans import reports

UTC = dt.timezone.utc


def _ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


# Made-up traffic rows for the test: (source, visitor, time, user agent, referer).
ROWS = [
    ("decisions", "v1", _ts(2024, 10, 30), "Googlebot/2.1", None),
    ("events", "v1", _ts(2024, 10, 31, 12), "GOOGLEBOT/2.1", None),
    ("events", "v1", _ts(2024, 11, 1), "Googlebot/2.2", None),
    ("events", None, _ts(2024, 11, 2), "Googlebot/2.1", None),
    ("decisions", "v2", _ts(2025, 10, 29, 23, 59, 59), None, "https://translate.google.com/"),
    ("events", "v2", _ts(2025, 1, 5, 8), "Googlebot/2.1", "https://translate.google.com/"),
    ("events", "v3", _ts(2025, 10, 30), "Googlebot/2.1", None),
    ("decisions", "v3", _ts(2025, 1, 1), "curl/8.4", None),
    ("events", "v4", _ts(2025, 1, 1), "Mozilla/5.0 Firefox/121", None),
]


@pytest.fixture(scope="module")
def sources(spark):
    schema = "visitor_id string, timestamp timestamp, user_agent string, referer string"
    dec = spark.createDataFrame([r[1:] for r in ROWS if r[0] == "decisions"], schema)
    evt = spark.createDataFrame([r[1:] for r in ROWS if r[0] == "events"], schema)
    return dec, evt


def _naive(t):
    return t.astimezone(UTC).replace(tzinfo=None)


def test_full_report(sources):
    got = [tuple(r) for r in reports.bot_family_report(*sources, "full", today=dt.date(2026, 1, 1)).collect()]
    t = [_naive(r[2]) for r in ROWS]
    assert got == [
        ("googlebot", 2, 1, 4, 1, 3, 1, 2, 1, 1, t[0], t[3], "googlebot/2.1 | googlebot/2.2"),
        ("curl", 1, 1, 1, 1, 0, 1, 0, 1, 0, t[7], t[7], "curl/8.4"),
        ("google-translation/proxy", 1, 1, 1, 0, 1, 0, 1, 0, 1, t[5], t[5], "googlebot/2.1"),
    ]


def test_compact_report(sources):
    got = [tuple(r) for r in reports.bot_family_report(*sources, "compact", today=dt.date(2026, 1, 1)).collect()]
    t = [_naive(r[2]) for r in ROWS]
    assert got == [
        ("google-translation/proxy", 2, 1, 2, 1, 1, 1, 1, 1, 1, t[5], t[4], " | googlebot/2.1"),
        ("googlebot", 2, 1, 3, 1, 2, 1, 2, 1, 1, t[0], t[2], "googlebot/2.1 | googlebot/2.2"),
        ("curl", 1, 1, 1, 1, 0, 1, 0, 1, 0, t[7], t[7], "curl/8.4"),
    ]


def test_exemplars(sources):
    got = sorted(tuple(r) for r in reports.top_user_agents_per_family(*sources, today=dt.date(2026, 1, 1)).collect())
    assert got == [
        ("curl", "curl/8.4", 1, 1),
        ("google-translation/proxy", "googlebot/2.1", 1, 1),
        ("googlebot", "googlebot/2.1", 3, 1),
        ("googlebot", "googlebot/2.2", 1, 1),
    ]


def test_flat_list(sources):
    got = [tuple(r)[:3] for r in reports.flat_bot_user_agents(*sources).collect()]
    assert got == [("googlebot/2.1", 4, 2), ("googlebot/2.2", 1, 1)]


def test_literal_boundaries_keep_only_the_referer_family(sources):
    got = [r.bot_family for r in reports.bot_family_report(
        *sources, "full", today=dt.date(2026, 1, 1), boundary="literal").collect()]
    assert got == ["google-translation/proxy"]
