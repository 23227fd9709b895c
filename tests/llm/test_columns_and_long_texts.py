"""What all text operators promise: a table's own columns stay, and long texts cost in proportion."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tripline.llm import decontamination, line_templates, main_text, pseudonyms, quality_rules, secrets
from tripline.llm import sentencepiece_viterbi, simhash

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
OWN = ["rules", "contamination", "text_hash", "lines", "dropped_lines", "replaced", "tokens", "n_tokens", "restored",
       "fingerprint", "component_id", "main_text", "node", "key", "template", "words", "is_trusted"]


def operators(docs, items):
    return {
        "quality rules": lambda: quality_rules.rule_statistics(docs, quality_rules.log_ratios(docs, docs.limit(2))),
        "line dedup": lambda: line_templates.drop_recurring_lines(docs),
        "contamination": lambda: decontamination.mark_contamination(docs, items),
        "near duplicates": lambda: simhash.one_per_group(docs),
        "pseudonyms": lambda: pseudonyms.replace_personal_data(docs, b"key"),
        "tokens": lambda: sentencepiece_viterbi.encoded(docs, MODEL),
        "main text": lambda: main_text.with_main_text(docs, "text"),
    }


@pytest.mark.parametrize("name", list(operators(None, None)))
def test_columns_of_the_table_stay(spark, name):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice("abcdefgh") * 3 for _ in range(70))) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").select(
        "*", *(F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in OWN))
    items = spark.createDataFrame([(1, "nothing of this")], "item_id bigint, text string")
    for r in operators(docs, items)[name]().collect():
        assert [r[c] for c in OWN] == [f"{c}{r['doc_id']}" for c in OWN]


@pytest.mark.parametrize("name", list(operators(None, None)))
@pytest.mark.parametrize("part, times", [("x", 300_000), ("0123456789abcdef; ", 50_000)])
def test_long_texts(spark, name, part, times):
    if name == "tokens" and part == "x":
        times //= 10  # one word is searched letter by letter
    docs = spark.createDataFrame([(1, part * times + " a.b@c.example")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    started = time.monotonic()
    assert operators(docs, items)[name]().count() == len(operators(docs, items)[name]().collect()) == 1
    assert time.monotonic() - started < 60


def test_many_secrets_in_one_text(spark):
    text = "".join(f"é {i:016x};" for i in range(50_000))  # numbers made up for the test
    started = time.monotonic()
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert [tuple(s) for s in found.base] == [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]{16,}", text)]
    assert time.monotonic() - started < 60
