"""Hand-derived labels for seed user agents and referers under each profile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botsift.operators import traffic as T

# (user agent, full family, compact family, flat keeps it); made-up agents for the test.
UA_CASES = [
    ("Mozilla/5.0 Chrome/120 Safari/537", None, None, False),
    (None, None, None, False),
    ("", None, None, False),
    ("Google-Read-Aloud", "google-read-aloud", "google-read-aloud", True),
    ("Speechify", "tts-reader", None, False),
    ("Googlebot/2.1", "googlebot", "googlebot", True),
    ("bingbot/2.0", "bingbot", "bingbot", True),
    ("BingPreview/1.0", "bingpreview", "bingpreview", False),
    ("DuckDuckBot/1.1", "duckduckbot", "duckduckbot", True),
    ("YandexBot/3.0", "yandexbot", "yandexbot", True),
    ("Yandex/1.01", "yandexbot", None, False),
    ("AhrefsBot/7.0; +http://ahrefs.com/robot/", "ahrefs", "ahrefs", True),
    ("SemrushBot/7; +http://www.semrush.com/bot.html", "semrush", "semrush", True),
    ("MJ12bot/1.4", None, "mj12bot", True),
    ("PetalBot", "petalbot", "petalbot", True),
    ("Screaming Frog SEO Spider", "screaming-frog", "screaming-frog", True),
    ("Applebot/0.1", "applebot", None, True),
    ("PhantomJS/2.1", "phantomjs", "phantomjs", True),
    ("HeadlessChrome/120", "headlesschrome", "headlesschrome", True),
    ("Playwright/1.40", "headless-automation", None, False),
    ("python-requests/2.31", "python-http", "python-requests", False),
    ("aiohttp/3.9", "python-http", None, False),
    ("okhttp/4.12", "okhttp", None, False),
    ("axios/1.6", "node-http", None, False),
    ("Apache-HttpClient/4.5", "httpclient", "httpclient", False),
    ("curl/8.4", "curl", "curl", False),
    ("Wget/1.21", "wget", None, False),
    ("Go-http-client/2.0", "go-http-client", None, False),
    ("Example Crawler", "other-bot-generic", "other-bot-generic", True),
    ("node-fetch/1.0", "other-bot-generic", None, True),
    ("Android 13; CUBOT X30", None, None, True),
    ("HeadlessChrome curl/8", "headlesschrome", "curl", True),
    ("curl HttpClient", "httpclient", "curl", False),
    ("my_bot", None, None, True),
    ("Google Read Aloud", "tts-reader", None, False),
    ("MJ12/1.0", "mj12bot", "mj12bot", True),
    ("ébot", "other-bot-generic", "other-bot-generic", True),
    ("screaming\x0bfrog", None, None, False),
    ("screaming\tfrog", "screaming-frog", "screaming-frog", False),
]

REF_CASES = [
    (None, None, None),
    ("https://Translate.Google.com/x", "google-translation/proxy", "google-translation/proxy"),
    ("https://example-com.translate.goog/", "google-translation/proxy", "google-translation/proxy"),
    ("https://googleweblight.com/", "google-translation/proxy", "google-translation/proxy"),
    ("https://webcache.googleusercontent.com/", "google-translation/proxy", "google-translation/proxy"),
    ("https://www.translatetheweb.com/", "microsoft-translation/proxy", None),
    ("https://translate.bing.com/", "microsoft-translation/proxy", None),
    ("https://www.example.com/", None, None),
]


def _traffic(spark, rows):
    df = spark.createDataFrame(rows, "visitor_id string, timestamp timestamp, user_agent string, referer string")
    return T.normalize_traffic(df, "decisions")


def test_user_agent_labels(spark):
    import datetime as dt
    ts = dt.datetime(2025, 1, 1)
    traffic = _traffic(spark, [("v", ts, ua, None) for ua, *_ in UA_CASES])
    got = (traffic.select(
        "ua",
        T.family_column("full").alias("full"),
        T.family_column("compact").alias("compact"),
        T.likely_bot().alias("flat"),
    ).collect())
    for (ua, full, compact, flat), row in zip(UA_CASES, got):
        assert (row.full, row.compact, row.flat) == (full, compact, flat), ua


def test_referer_labels(spark):
    import datetime as dt
    ts = dt.datetime(2025, 1, 1)
    traffic = _traffic(spark, [("v", ts, "Mozilla/5.0", ref) for ref, *_ in REF_CASES])
    got = traffic.select(T.family_column("full").alias("full"), T.family_column("compact").alias("compact")).collect()
    for (ref, full, compact), row in zip(REF_CASES, got):
        assert (row.full, row.compact) == (full, compact), ref


def test_literal_boundary_mode_needs_the_backspace_byte(spark):
    import datetime as dt
    ts = dt.datetime(2025, 1, 1)
    traffic = _traffic(spark, [("v", ts, "Googlebot/2.1", None), ("v", ts, "x\x08googlebot\x08", None)])
    got = [r.f for r in traffic.select(T.family_column("full", "literal").alias("f")).collect()]
    assert got == [None, "googlebot"]


def test_classify_filter_evaluates_rules_once(spark):
    import datetime as dt
    traffic = _traffic(spark, [("v", dt.datetime(2025, 1, 1), "curl/8", None)])
    plan = T.keep_bots(T.classify_full(traffic), "full")._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)
