"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words, and the mix as a whole should keep each
language's share of the words. Of all rates at which documents could be taken, the
ones wanted are those that meet the sources' targets, come near the languages' shares
and otherwise differ least, in relative entropy per word, from taking every document
once. Their logits are the sum of a tilt of the source and one of the language. Newton
steps find the languages' tilts from sums over all documents; the tilt of a source then
follows from its target. The rates are rounded to whole copies so that each source's
total stays at its target.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from botsift import tables

#: Documents of a source whose running sums one task forms.
SLOT = 4000
#: Passes that fill what is left of a target with ever smaller documents.
FILLS = 5
#: How readily a language's share gives way: by this part of it for each unit of tilt. A language that is alone in its sources has to.
SLACK = 0.05


def word_count(text: str) -> Column:
    """Words between ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: int) -> DataFrame:
    """Target of each source, from ``source`` and ``source_size``.

    Sources in order of their code points, null last, get ``weights`` in turn
    and split ``share`` of all words by them. No target exceeds ``most`` times
    its source; what is over goes to the others by weight. Adds ``source_no``
    and ``target``. There is one row per source, so the windows are small.
    """
    every = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod("source_no", F.lit(len(weights))).cast("int") + 1)
    numbered = (sizes.withColumn("source_no", F.row_number().over(every) - 1).withColumn("weight", weight)
                .withColumn("limit", F.col("source_size") * float(most)))
    whole = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    # The level that fills the sources: raised as long as the next one is full below it.
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (numbered.withColumn("level", level).withColumn("level", F.max("level").over(whole))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def _rates(tilt: list[float], most: int) -> Column:
    """Rates of a source's languages that meet its ``target``, given the languages' tilts.

    ``words`` has the source's words by language, in the order of ``tilt``. Rates lie between 0 and ``most``.
    """
    def rate(logit: Column) -> Column:
        return most / (1 + (most - 1) * F.exp(-F.greatest(F.least(logit, F.lit(500.0)), F.lit(-500.0))))

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        taken = _total(F.zip_with("words", tilts, lambda words, t: words * rate(middle + t)))
        return (F.when(taken > F.col("target"), F.struct(range_["low"].alias("low"), middle.alias("high")))
                .otherwise(F.struct(middle.alias("low"), range_["high"].alias("high"))))

    tilts, far = F.lit(tilt), 50 + max(map(abs, tilt))
    start = F.struct(F.lit(-far).alias("low"), F.lit(far).alias("high"))
    own = F.aggregate(F.sequence(F.lit(1), F.lit(70)), start, halve, lambda range_: (range_["low"] + range_["high"]) / 2)
    full = F.col("target") >= most * _total(F.col("words")) * (1 - 1e-12)
    # In a list of its own, the source's tilt is found once, not once per language.
    found = F.transform(F.array(own), lambda o: F.transform(tilts, lambda t: rate(o + t)))[0]
    return F.when(full, F.transform(tilts, lambda t: F.lit(float(most)))).otherwise(found)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def balance(sources: DataFrame, shares: np.ndarray, most: int) -> list[float]:
    """Tilts of the languages for which the mix comes near their ``shares`` while all sources meet their targets.

    Takes one row per source: ``target`` and ``words``, its words by language. Each
    Newton step sums the gradient and the Hessian over all sources.
    """
    size, tilt = len(shares), np.zeros(len(shares))
    # Sums of decimals don't depend on the order of the rows, so reruns agree.
    exact = lambda value: F.sum(value.cast("decimal(28,8)")).cast("double")
    while True:
        taken = F.zip_with("words", "rates", lambda words, rate: words * rate)
        slope = F.zip_with("taken", "rates", lambda taken, rate: taken * (1 - rate / most))  # by the logit
        found = (sources.withColumn("rates", _rates(tilt.tolist(), most)).withColumn("taken", taken).withColumn("slope", slope)
                 .withColumn("whole", F.greatest(_total(F.col("slope")), F.lit(1e-300)))
                 .select("taken", "slope", "whole", F.posexplode("slope").alias("i", "left"))
                 .select("taken", "whole", "i", "left", F.posexplode("slope").alias("j", "right"))
                 .groupBy("i", "j").agg(exact(F.col("taken")[F.col("i")]).alias("taken"), exact(F.col("left")).alias("slope"),
                                        exact(F.col("left") * F.col("right") / F.col("whole")).alias("bent"))).collect()
        taken, bent = np.zeros(size), np.zeros((size, size))
        for row in found:
            # A source's own tilt gives way so that its total stays.
            bent[row["i"], row["j"]] = (row["slope"] if row["i"] == row["j"] else 0.0) - row["bent"]
            taken[row["i"]] = row["taken"]
        wanted = shares * taken.sum()
        slack = SLACK * np.maximum(wanted, 1.0)
        missing = wanted - taken - slack * tilt
        if np.abs(missing).max() <= 1e-6 * max(taken.sum(), 1.0):
            return tilt.tolist()
        step = np.linalg.solve(bent + np.diag(slack), missing)
        reach = 2 * np.abs(step).max()
        tilt = tilt + step * np.log1p(reach) / reach  # shorter while far away, where the slopes don't hold


def _fill(docs: DataFrame, part: list[str], goal: str) -> DataFrame:
    """Give one more copy to documents, in random order, as long as the ``goal`` of their ``part`` has room."""
    taken = docs.groupBy(*part).agg((F.first(goal) - F.sum(F.col("size") * F.col("copies"))).alias("room"))
    docs = docs.join(tables.materialize(taken, "room"), part)
    docs = docs.withColumn("open", F.when(~F.col("extra") & (F.col("size") > 0) & (F.col("size") <= F.col("room")),
                                          F.col("size")).otherwise(0))
    ahead = (Window.partitionBy(*part).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    slots = tables.materialize(docs.groupBy(*part, "slot").agg(F.sum("open").alias("all"))
                               .withColumn("ahead", F.coalesce(F.sum("all").over(ahead), F.lit(0))).drop("all"), "slots")
    within = Window.partitionBy(*part, "slot").orderBy("place", "doc_id", "size")
    reached = F.col("ahead") + F.sum("open").over(within.rowsBetween(Window.unboundedPreceding, 0))
    more = (F.col("open") > 0) & (reached <= F.col("room"))
    return tables.materialize(
        docs.join(slots, [*part, "slot"]).withColumn("more", more)
        .withColumn("copies", F.col("copies") + F.col("more").cast("long"))
        .withColumn("extra", F.col("extra") | F.col("more")).drop("room", "open", "ahead", "more"), "filled")


def mix(df: DataFrame, weights: list[int], share: float = 1.5, most: int = 2) -> DataFrame:
    """Decide how often each document is taken so that sources reach their target shares.

    Takes ``doc_id``, ``text``, ``source`` and, if there is one, ``lang``. Returns one row per input row:
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words of its
    source to take), ``copies`` (0 to ``most``) and ``taken`` (``size`` times
    ``copies``). Null texts have no words; documents without words are taken
    once. A null source is a source of its own. Which documents get the extra
    copies depends only on their ids and sizes, so reruns agree.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in df.columns else F.lit("")
    sized = tables.materialize(df.select("doc_id", "source", language.alias("language"), word_count("text").alias("size")), "sizes")
    cells = tables.materialize(sized.groupBy("source", "language").agg(F.sum("size").alias("words"), F.count("*").alias("documents")), "cells")
    sources = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = tables.materialize(source_targets(sources, weights, share, most).withColumnRenamed("source", "named"), "targets")
    cells = cells.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("source")

    languages = cells.groupBy("language").agg(F.sum("words").alias("words")).orderBy("language").toPandas()
    names, shares = list(languages["language"]), languages["words"].to_numpy(float) / max(languages["words"].sum(), 1)
    by_language = F.map_from_entries(F.collect_list(F.struct("language", F.col("words").cast("double"))))
    rows = tables.materialize(
        cells.groupBy("source_no", "target").agg(by_language.alias("found"))
        .select("source_no", "target", F.transform(F.lit(names or [""]), lambda n: F.coalesce(F.col("found")[n], F.lit(0.0))).alias("words")), "words")
    rates = _rates(balance(rows, shares, most), most) if names else F.col("words")
    rates = rows.select("source_no", F.posexplode(rates).alias("at", "rate"))
    rates = rates.select("source_no", F.lit(names or [""])[F.col("at")].alias("language"), "rate")
    cells = tables.materialize(cells.join(rates, ["source_no", "language"]).withColumn("goal", F.col("words") * F.col("rate"))
                               .withColumnRenamed("language", "spoken"), "cells")
    place = F.pmod(F.xxhash64("doc_id", "size"), F.lit(2**31)) / float(2**31)
    docs = (sized.join(cells, F.col("source").eqNullSafe(F.col("named")) & (F.col("language") == F.col("spoken")))
            .withColumn("place", place)
            .withColumn("slot", F.floor(F.col("place") * F.ceil(F.col("documents") / SLOT)))
            # A rate that is whole but for its last digits counts as whole.
            .withColumn("copies", F.least(F.floor(F.col("rate") + 1e-9), F.lit(most)))
            .withColumn("extra", F.col("copies") >= most)
            .select("doc_id", "size", "source_no", "language", "source_size", "target", "goal", "place", "slot", "copies", "extra"))
    docs = tables.materialize(docs, "rates")
    for _ in range(FILLS):
        docs = _fill(docs, ["source_no", "language"], "goal")
    for _ in range(2):  # what the languages of a source leave over
        docs = _fill(docs, ["source_no"], "target")
    copies = F.when(F.col("size") > 0, F.col("copies")).otherwise(1)
    return docs.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                       (F.col("size") * F.col("copies")).alias("taken"))


def take_copies(df: DataFrame, mixed: DataFrame) -> DataFrame:
    """Repeat each row of ``df`` as often as ``mixed`` says for its ``doc_id``; rows that it doesn't name stay once."""
    copies = mixed.where("doc_id is not null").groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
    times = F.coalesce("mixed_copies", F.lit(1)).cast("int")
    return (df.join(copies, F.col("doc_id") == F.col("mixed_id"), "left")
            .withColumn("mixed_copies", F.explode(F.array_repeat(F.lit(1), times))).select(*(f"`{c}`" for c in df.columns)))
