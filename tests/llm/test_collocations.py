"""Phrase collocations against a plain count over the same texts."""

import random
import re
from collections import Counter

from tripline.llm.collocations import collocations, likely_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    found = []
    for (lang, words), a in candidates.items():
        n = totals[lang]
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        inside = any(longer_lang == lang and len(longer) > len(words) and b >= a
                     and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                     for (longer_lang, longer), b in candidates.items())
        if not inside:
            score, _, left, right = min(cuts)
            found.append((lang, " ".join(words), a, left, right, n, score))
    out = []
    for lang in {f[0] for f in found}:
        own = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))
        out += [(lang, i + 1, *f[1:]) for i, f in enumerate(own[:top])]
    return sorted(out)


def test_equals_plain_counts(spark):
    rng = random.Random(5)
    words = ["New", "york", "city", "of", "the", "taxi", "Été", "a.b", "x"]
    rows = [(rng.choice(["en", "de", None]),
             "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "! "]) for _ in range(60)))
            for _ in range(60)]
    rows += [("en", None), ("en", ""), ("fr", "..."), ("en", "new york city " * 30), ("en", "new york city " * 30)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "lang string, text string, words string")
    for min_count, top in ((4, 2000), (12, 7)):
        found = sorted(tuple(r) for r in collocations(docs, min_count=min_count, top=top).collect())
        assert found == plain_collocations(rows, min_count, top)
        assert found


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    result = collocations(docs)
    assert result.columns == COLUMNS and result.count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_listed(spark):
    """Only phrases that can be frequent reach the count, so its shuffle does not grow with rare ones."""
    rows = [("en", ["a", "b"] * 5), ("en", ["b", "c"] * 5), ("en", ["a", "b", "c", "d"])]
    listed = Counter(r["phrase"] for r in likely_phrases(spark.createDataFrame(rows, "lang string, words array<string>"),
                                                         min_count=4).collect())
    assert listed["a b"] == 6 and listed["b c"] == 6 and listed["a b a"] == 4
    assert listed["d"] == 1 and not {"a b c", "c d", "a b c d"} & set(listed)
