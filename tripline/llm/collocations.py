"""Phrase collocations: word sequences that occur more often than their parts suggest.

Phrases of two to five words are counted per language. A phrase can only be frequent if all
pairs and triples of neighbours in it are, so two passes come first: one counts the hashes of
all pairs, the next those of the triples made of frequent pairs. Each leaves a bitmap of fixed
size. The last pass then lists, for every word, the phrases that start there and pass both
bitmaps. Nearly all of them are frequent, so each task adds up most of its own before the
shuffle, and rare word sequences never leave it as text.

Hashes that share a bit only let a rare phrase through: the counts that decide are those of the
words themselves.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.common import stored

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
BREAKS = ".,;:!?\n\x0b\x0c\r"
BREAK = "."
BITS = 1 << 24  # of each bitmap: 2 MB, sparse for up to some million frequent pairs
PARTS = 64
LEADS = [f"w{i}" for i in range(1, LONGEST + 1)]


def piece_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; ``BREAK`` stands between its pieces."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + BREAKS + "\t",
                        ascii_lowercase + BREAK * len(BREAKS) + " ")
    return F.array_remove(F.split(F.replace(plain, F.lit(BREAK), F.lit(f" {BREAK} ")), " "), "")


def _lead_windows(words: DataFrame, leads: list[str]) -> DataFrame:
    """One row per word with the next ones beside it; null beyond the text's end."""
    shifted = words.select("lang", *(F.slice("words", i + 1, F.size("words")).alias(c)
                                     for i, c in enumerate(leads)))
    return shifted.select("lang", F.inline(F.arrays_zip(*leads))).where(F.col(leads[0]) != BREAK)


def _bitmap(windows: DataFrame, leads: list[str], min_count: int) -> Column:
    """A bit for each hash that at least ``min_count`` of the windows have, as an array of longs."""
    frequent = windows.groupBy(F.hash("lang", *leads).alias("hash")).count().where(F.col("count") >= min_count)
    cells = frequent.selectExpr(f"shiftright(hash & {BITS - 1}, 6) AS cell", "shiftleft(1L, hash & 63) AS bits")
    empty = windows.sparkSession.range(BITS // 64).selectExpr("CAST(id AS INT) AS cell", "0L AS bits")
    whole = cells.unionByName(empty).groupBy("cell").agg(F.bit_or("bits").alias("bits"))
    # One row of fixed size, whatever the corpus.
    bitmap = whole.agg(F.array_sort(F.collect_list(F.struct("cell", "bits")))["bits"].alias("bitmap"))
    return stored(bitmap, f"frequent-{len(leads)}-word-phrases").scalar()


def _may_be_frequent(bitmap: Column, leads: list[str]) -> Column:
    """Whether the bitmap has the phrase in ``leads``; false if the piece ends before it does."""
    place = F.hash("lang", *leads).bitwiseAND(BITS - 1)
    is_set = F.getbit(F.get(bitmap, F.shiftright(place, 6)), place.bitwiseAND(63)) == 1
    return F.coalesce((F.col(leads[-1]) != BREAK) & is_set, F.lit(False))


def likely_phrases(words: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase): every word, and every longer phrase whose pairs and triples are all frequent."""
    pairs = _bitmap(_lead_windows(words, LEADS[:2]).where(F.col("w2") != BREAK), LEADS[:2], min_count)
    triples = _bitmap(_lead_windows(words, LEADS[:3]).where(_may_be_frequent(pairs, LEADS[:2]))
                      .where(_may_be_frequent(pairs, LEADS[1:3])), LEADS[:3], min_count)
    phrases = [F.concat_ws(" ", *LEADS[:size]) for size in range(1, LONGEST + 1)]
    starting = F.when(~_may_be_frequent(pairs, LEADS[:2]), F.array(*phrases[:1]))
    for size in range(3, LONGEST + 1):
        goes_on = _may_be_frequent(pairs, LEADS[size - 2:size]) & _may_be_frequent(triples, LEADS[size - 3:size])
        starting = starting.when(~goes_on, F.array(*phrases[:size - 1]))
    return _lead_windows(words, LEADS).select("lang", F.explode(starting.otherwise(F.array(*phrases))).alias("phrase"))


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, length, phrase, n): all words, and the longer phrases with ``min_count`` occurrences."""
    words = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), piece_words(F.col(text)).alias("words"))
    counts = likely_phrases(words, min_count).groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("n"))
    return (counts.select("lang", F.size(F.split("phrase", " ")).alias("length"), "phrase", "n")
            .where((F.col("length") == 1) | (F.col("n") >= min_count)))


def _part(words: str, first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the least score
    1000 * a * n / (l * r), ``n`` all words of the language. A phrase that always stands
    inside the same longer phrase is left out. Null texts have no words, a null language
    counts as ``und``, repeated rows count each time, and an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, text, lang, min_count), "phrase-counts")
    # A language's total meets its phrases in parts, so that no task gets all of them.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).cast("int")
    totals = (counts.where("length = 1").groupBy("lang").agg(F.sum("n").alias("words_n"))
              .select("lang", "words_n", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")))
    parts = counts.where(F.col("n") >= min_count).select("lang", "phrase", "n")  # part of a phrase: as frequent
    candidates = counts.where("length > 1").select(
        "lang", "phrase", "length", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = (candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", _part("words", 1, F.col("k")).alias("first"),
                    _part("words", F.col("k") + 1, F.col("length") - F.col("k")).alias("rest")))
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    wide = lambda c: f"CAST({c} AS DECIMAL(19, 0))"  # products of two may pass 64 bits
    score = F.expr(f"({wide('1000 * a')} * {wide('words_n')}) div ({wide('l')} * {wide('r')})")
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .withColumn("part", part).join(totals, ["lang", "part"])
              .groupBy("lang", "phrase", "a", F.col("words_n").alias("n"))
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    # (start, size) of every part of a longer phrase that is a candidate itself.
    inner = (candidates.where("length > 2")
             .select("lang", "a", "length", "words", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
             .groupBy("lang", _part("words", F.col("start"), F.col("size")).alias("phrase"))
             .agg(F.max("a").alias("inside")))
    free = (scored.join(inner, ["lang", "phrase"], "left").where("inside IS NULL OR inside < a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

    # A language is ranked in parts first, so that no task sorts all of its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = (free.withColumn("part", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= top))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
