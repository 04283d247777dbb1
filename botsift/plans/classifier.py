"""A token-level naive Bayes model of bot user agents, learned from edge verdicts.

The edge network scores every request. Requests with a low score that are
not verified, or that are verified bots, are taken as bots; requests with a
score at or above the threshold that are not verified are taken as people.
Requests without a score are not labelled.

Each user agent is cut into lower-case alphanumeric tokens. Per token the
model keeps how many bot and human requests contain it, and a smoothed
log-odds weight. A user agent's score is the prior log-odds plus the sum of
its distinct tokens' weights. Training is two aggregations (token counts
with map-side partial aggregation, and class totals), so it scales with the
request log; scoring is an equi-join of exploded tokens with the weights.

Tokens with a strong bot weight that the regular-expression rules do not
already catch are the proposed rule candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions import rules
from botsift.operators import verdicts as V

SMOOTHING = 1.0
MIN_SUPPORT = 5


def labelled_requests(requests: DataFrame, threshold: int = V.SCORE_THRESHOLD) -> DataFrame:
    """``(request_id, ua, tokens, is_bot)`` for requests the edge verdict labels."""
    score = F.col("bot_score")
    verified = F.coalesce(F.col("verified_bot"), F.lit(False))
    label = (F.when(verified, True)
             .when(score.isNotNull() & (score < threshold), True)
             .when(score.isNotNull(), False))
    ua = F.lower(V.header("user_agent"))
    tokens = F.array_distinct(F.filter(F.split(ua, "[^a-z0-9]+"), lambda t: F.length(t) >= 2))
    return requests.select("request_id", ua.alias("ua"), tokens.alias("tokens"),
                           label.alias("is_bot")).filter(F.col("is_bot").isNotNull())


def split_by_hash(df: DataFrame, key: str = "request_id", held_out_tenths: int = 2):
    """Deterministic train and held-out parts by a hash of ``key``."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(10))
    return df.filter(bucket >= held_out_tenths), df.filter(bucket < held_out_tenths)


def train(labelled: DataFrame, smoothing: float = SMOOTHING) -> tuple[DataFrame, DataFrame]:
    """Token weights and the class totals they were learned from."""
    totals = labelled.agg(
        F.count_if("is_bot").alias("bots"), F.count_if(~F.col("is_bot")).alias("humans"))
    counts = labelled.select(F.explode("tokens").alias("token"), "is_bot").groupBy("token").agg(
        F.count_if("is_bot").alias("bot_requests"), F.count_if(~F.col("is_bot")).alias("human_requests"))
    a = F.lit(smoothing)
    weights = counts.join(F.broadcast(totals), how="cross").withColumn(
        "log_odds",
        F.log((F.col("bot_requests") + a) / (F.col("bots") + 2 * a))
        - F.log((F.col("human_requests") + a) / (F.col("humans") + 2 * a)),
    ).drop("bots", "humans")
    return weights, totals


def score(labelled: DataFrame, weights: DataFrame, totals: DataFrame) -> DataFrame:
    """Bot log-odds per request: the prior plus its tokens' weights."""
    exploded = labelled.select("request_id", F.explode("tokens").alias("token"))
    per_request = exploded.join(weights.select("token", "log_odds"), "token").groupBy("request_id").agg(
        F.sum("log_odds").alias("evidence"))
    prior = totals.select(F.log((F.col("bots") + 1) / (F.col("humans") + 1)).alias("prior"))
    return (labelled.select("request_id", "is_bot").join(per_request, "request_id", "left")
            .join(F.broadcast(prior), how="cross")
            .withColumn("bot_log_odds", F.col("prior") + F.coalesce(F.col("evidence"), F.lit(0.0)))
            .withColumn("predicted_bot", F.col("bot_log_odds") > 0))


def held_out_accuracy(requests: DataFrame) -> DataFrame:
    """Accuracy of the model on the held-out part, next to always guessing the majority."""
    labelled = labelled_requests(requests)
    train_part, test_part = split_by_hash(labelled)
    weights, totals = train(train_part)
    scored = score(test_part, weights, totals)
    return scored.agg(
        F.avg((F.col("predicted_bot") == F.col("is_bot")).cast("double")).alias("accuracy"),
        F.greatest(F.avg(F.col("is_bot").cast("double")), F.avg((~F.col("is_bot")).cast("double")))
        .alias("majority_baseline"),
        F.count(F.lit(1)).alias("held_out_requests"),
    )


def rule_candidates(requests: DataFrame, min_support: int = MIN_SUPPORT,
                    min_log_odds: float = 2.0) -> DataFrame:
    """Tokens that mark bots and that user agents caught by no regex rule carry.

    For each candidate token: its bot and human request counts, its weight,
    and how many bot requests carry it while escaping both the full rules
    and the edge handler's user-agent patterns.
    """
    labelled = labelled_requests(requests)
    weights, _ = train(labelled)
    ua = F.col("ua")
    caught = rules.first_match(rules.FULL_RULES, ua, F.lit("")).isNotNull() | V.ua_looks_bot(ua)
    missed = (labelled.filter(F.col("is_bot")).select("tokens", caught.alias("_caught"))
              .filter(~F.col("_caught")).select(F.explode("tokens").alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("uncaught_bot_requests")))
    return (weights.filter((F.col("bot_requests") >= min_support) & (F.col("log_odds") >= min_log_odds))
            .join(missed, "token")
            .select("token", "bot_requests", "human_requests", "uncaught_bot_requests", "log_odds")
            .orderBy(F.col("uncaught_bot_requests").desc(), F.col("token")))
