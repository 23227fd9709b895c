"""Quality rules: repetition checks and a trusted-versus-raw n-gram likelihood ratio.

Words and word pairs are hashed into buckets. Two multinomials over the buckets are
estimated: one from trusted documents, one from the whole corpus. A document's score is
the mean log ratio of its n-grams under the two (mean, so that length does not matter):
text the trusted documents would rarely hold scores low. A fixed threshold decides for
every document alike, without sampling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.common import doubles, free_name, words_of

BUCKETS = 1 << 15
PRIOR = 16  # n-grams per bucket drawn from the corpus before the trusted ones
MIN_SCORE = -0.065
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def word_buckets(words: Column, buckets: int = BUCKETS) -> Column:
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(buckets)))


def with_pairs(ones: Column, buckets: int = BUCKETS) -> Column:
    """Bucket numbers of words, followed by those of all pairs of neighbouring words."""
    return let(ones, lambda one: F.concat(one, F.transform(
        F.slice(one, 2, F.greatest(F.size(one) - 1, F.lit(0))),
        lambda b, i: F.pmod(F.hash(one[i], b), F.lit(buckets)))))


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
               buckets: int = BUCKETS) -> list[float]:
    """log p(bucket | trusted) - log p(bucket | corpus) per bucket.

    The corpus counts cover every document, the trusted ones every document whose key is in
    the table ``trusted``. Without trusted documents all ratios are 0. Only keys and bucket
    numbers of two bytes per word are shuffled for that, in the same way at every size.
    """
    if buckets > 1 << 15:
        raise ValueError("bucket numbers must fit into two bytes")
    chosen = trusted.where(F.col(key).isNotNull()).select(key).distinct().withColumn("is_trusted", F.lit(1))
    words = docs.select(key, word_buckets(words_of(F.col(text)), buckets).cast("array<smallint>").alias("words"))
    grams = (words.join(chosen.hint("shuffle_merge"), key, "left")
             .select("is_trusted", F.explode(with_pairs(F.col("words").cast("array<int>"), buckets)).alias("bucket")))
    counts = {r["bucket"]: (r["good"], r["raw"]) for r in
              grams.groupBy("bucket").agg(F.count("is_trusted").alias("good"), F.count("*").alias("raw")).collect()}
    good, raw = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not good:
        return [0.0] * buckets
    # Buckets with few trusted n-grams lean on the corpus, so that rare words count for little.
    prior = PRIOR * buckets
    ratios = []
    for b in range(buckets):
        g, r = counts.get(b, (0, 0))
        corpus = (r + 1) / (raw + buckets)
        ratios.append(math.log((g + prior * corpus) / (good + prior)) - math.log(corpus))
    return ratios


def _repeat_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.slice(h, 3, F.greatest(F.size(h) - 2, F.lit(0))), lambda c, i: F.xxhash64(h[i], h[i + 1], c)))

    def covered(w: Column) -> Column:
        ranked = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(ranked, lambda s: F.sort_array(F.transform(
            F.filter(F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), (
                ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | (F.get(s, k + 1)["h"] == x["h"])).alias("twice"))),
                lambda x: x["twice"]), lambda x: x["i"])))
        # Windows cover three words each, less where they overlap the window before.
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.when(k > 0, F.least(x - F.get(p, k - 1), F.lit(3))).otherwise(3)),
            F.lit(0), lambda a, x: a + x))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def rule_statistics(docs: DataFrame, ratios: list[float], text: str = "text", buckets: int = BUCKETS,
                    min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with a last column, the struct ``rules``, that holds the counts and the verdict.

    If ``docs`` has a column of that name already, the new one is called ``rules_``.

    A null text counts as empty; texts without a word fail the base rules. Every row is
    judged by itself, so repeated rows get equal verdicts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    ratio = doubles(ratios)

    def judged(words: Column) -> Column:
        score = let(with_pairs(word_buckets(words, buckets), buckets), lambda grams: F.aggregate(
            grams, F.lit(0.0), lambda total, b: total + ratio[b]) / F.greatest(F.size(grams), F.lit(1)))
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            score.alias("score"))

    def with_verdict(rules: Column) -> Column:
        failed = ((rules["n_words"] < MIN_WORDS)
                  | (100 * rules["n_repeat_words"] > MAX_REPEAT_PERCENT * rules["n_words"]))
        return rules.withField("base_failed", failed).withField("kept", ~failed & (rules["score"] >= min_score))

    # One expression for everything: a filter on the verdict then computes the counts only once.
    return docs.select("*", let(let(words_of(F.col(text)), judged), with_verdict).alias(free_name(docs, "rules")))
