"""Secret scans: known credential patterns and a randomness test battery.

Three patterns name secrets by their form. Beyond them, every long run of encoding
characters is a candidate. Its encoding (hexadecimal or up to base64) is inferred from its
characters, and three tests compare it with what words, paths and numbers look like:

- chi-squared uniformity over the encoding's alphabet, in the form of the rate at which two
  characters agree: keys use all symbols evenly, words repeat a few letters;
- runs: keys change between digits, capitals and small letters far more often;
- serial correlation: neighbours in a key are unrelated, in counters and patterns they are
  not, so a high correlation speaks against a key.

Together they give a p-value for "ordinary text", which falls with the candidate's length.
Benjamini-Hochberg thresholds in each length class bound the share of false finds among
all finds of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.common import stored
from tripline.llm.quality_rules import let

# The hexadecimal and access-key patterns state the least length themselves; an assignment
# is matched whole first and then judged by the length of its value.
ASSIGN_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = ASSIGN_NAME + r"[A-Za-z0-9+/_.=-]+"
ASSIGN_VALUE = r"[A-Za-z0-9+/_.=-]{12,}$"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"
FALSE_SHARE = 0.01  # bound on the share of false finds
LENGTH_STEP, LENGTH_CLASSES = 8, 16
BLOCK = 256  # matches whose spans are built up together
SCORE_CLASSES = 400  # p-values are counted by tenths of a decimal digit

_SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, value), offsets in code points.

    Offsets add up the lengths of the matches and of the pieces between them, first of whole
    blocks of matches and then within each block, so that many matches cost little more each.
    """
    none = F.array().cast(_SPAN)

    def step(acc: Column, part: Column) -> Column:
        return let(acc["at"] + F.length(part["gap"]), lambda start: F.struct(
            (start + F.length(part["value"])).alias("at"),
            F.concat(acc["out"], F.array(F.struct(
                start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(part["value"])).alias("end"),
                part["value"].alias("value")))).alias("out")))

    def placed(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")),
                             lambda j: F.slice(parts, j * BLOCK + 1, BLOCK))
        return let(blocks, lambda each: let(starts(each), lambda at: F.flatten(F.transform(
            each, lambda block, j: F.aggregate(block, F.struct(at[j].alias("at"), none.alias("out")), step)["out"]))))

    def starts(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(
            block, F.lit(0).cast("bigint"), lambda n, part: n + F.length(part["gap"]) + F.length(part["value"])))
        return F.aggregate(lengths, F.array(F.lit(0).cast("bigint")),
                           lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    matches = F.filter(parts, lambda p: p["value"].isNotNull())
    return F.when(text.rlike(pattern), let(matches, placed)).otherwise(none)


def base_spans(text: Column) -> Column:
    assigned = F.filter(spans(text, ASSIGN, 0),
                        lambda s: F.regexp_replace(s["value"], "^" + ASSIGN_NAME, "").rlike("^" + ASSIGN_VALUE))
    return F.array_sort(F.concat(assigned, spans(text, ACCESS, 1), spans(text, HEX, 2)))


def randomness(value: Column) -> Column:
    """-log10 p of "ordinary text" for a candidate: near 0 for words, high for keys."""
    def tests(codes: Column) -> Column:
        n = F.size(codes).cast("double")
        # Rate at which two characters of ordinary text agree, and its variance for one character:
        # digits and a few letters in hexadecimal runs, letters of words in wider encodings.
        is_hex = value.rlike("^([0-9a-f]+|[0-9A-F]+)$")
        rate, spread = F.when(is_hex, 0.15).otherwise(0.065), F.when(is_hex, 0.0075).otherwise(0.0013)
        agree = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda total, k: total + let(
            F.size(F.filter(codes, lambda c: c == k)), lambda c: (c * (c - 1)).cast("double"))) / (n * (n - 1))
        even = (rate - agree) / F.sqrt(2 * rate / (n * (n - 1)) + 4 * spread / n)
        # Names and paths change their character class about once in ten characters.
        changes = let(F.transform(codes, lambda c: F.when(c <= 10, 0).when((c > 36) & (c <= 62), 2).otherwise(1)),
                      lambda ks: F.size(F.filter(ks, lambda x, i: (i > 0) & (x != F.get(ks, i - 1)))))
        runs = (changes - (n - 1) / 10) / F.sqrt((n - 1) / 10)
        mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
        serial = let(F.transform(codes, lambda c: c - mean), lambda d: F.abs(
            F.aggregate(F.transform(d, lambda x, i: F.coalesce(x * F.get(d, i + 1), F.lit(0.0))),
                        F.lit(0.0), lambda a, x: a + x)
            / F.greatest(F.aggregate(d, F.lit(0.0), lambda a, x: a + x * x), F.lit(1e-9))) * F.sqrt(n))
        z = (even + runs) / F.sqrt(F.lit(2.0)) - F.greatest(serial - 2, F.lit(0.0))
        # Upper normal tail: exp(-z * z / 2) / (2 * (1 + z)) bounds it closely enough from above.
        return let(z, lambda z: F.when(z <= 0, 0.0).otherwise(
            (z * z / 2 + F.log(2 * (1 + z))) / F.log(F.lit(10.0))))

    characters = F.array_remove(F.split(value, ""), "")
    return let(F.transform(characters, lambda c: F.position(c, F.lit(ALPHABET))), tests)


def thresholds(scored: DataFrame, false_share: float = FALSE_SHARE) -> list[float]:
    """Least score class that counts as a find, per length class.

    ``scored`` has an array column ``candidates``. Only a histogram of fixed size reaches the driver.
    """
    counts = (scored.select(F.explode("candidates").alias("c"))
              .groupBy("c.length_class", "c.score").count().collect())
    least = []
    for length in range(LENGTH_CLASSES):
        own = sorted(((r["score"], r["count"]) for r in counts if r["length_class"] == length), reverse=True)
        total, found, best = sum(c for _, c in own), 0, SCORE_CLASSES + 1
        for score, count in own:
            found += count
            if total * 10 ** (-score / 10) <= false_share * found:
                best = score
        least.append(best)
    return least


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 false_share: float = FALSE_SHARE) -> DataFrame:
    """(key, base, spans) per row: the spans of the patterns, and all spans with the random ones.

    A span is (start, kind, end), kind being its position in ``KINDS``. Null and empty texts
    have none; repeated rows get equal spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    candidates = F.transform(spans(body, CANDIDATE, 3), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.least(F.floor((s["end"] - s["start"]) / LENGTH_STEP), F.lit(LENGTH_CLASSES - 1)).cast("int")
        .alias("length_class"),
        F.least(F.floor(10 * randomness(s["value"])), F.lit(SCORE_CLASSES)).cast("int").alias("score")))
    plain = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    scored = stored(docs.select(key, F.transform(base_spans(body), plain).alias("base"),
                                candidates.alias("candidates")), "secrets")
    least = F.array(*(F.lit(t) for t in thresholds(scored, false_share)))
    added = F.filter("candidates", lambda c: (c["score"] >= least[c["length_class"]]) & ~F.exists(
        "base", lambda b: (b["start"] <= c["start"]) & (b["end"] >= c["end"])))
    return scored.select(key, "base", F.array_sort(F.concat("base", F.transform(added, plain))).alias("spans"))


def spans_text(column: str) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
