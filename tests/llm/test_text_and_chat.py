"""Pseudonyms, tokens, reply trees and page languages; all inputs are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tripline.llm import language_id, pseudonyms, reply_trees, sentencepiece_viterbi

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_permutation_is_one_to_one():
    permute = pseudonyms.Permutation(b"key")
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(i, size, "x") for i in range(size)) == list(range(size))
    assert [permute(i, 1000, "x") for i in range(9)] != [pseudonyms.Permutation(b"other")(i, 1000, "x") for i in range(9)]


def test_pseudonyms_keep_formats_and_links():
    permute = pseudonyms.Permutation(b"key")
    replace = lambda text: pseudonyms.pseudonymise(text, permute)[0]
    card = replace("4111 1111 1111 1111")
    assert re.fullmatch(r"(\d{4} ){3}\d{4}", card) and card != "4111 1111 1111 1111"
    assert pseudonyms._luhn(card.replace(" ", "")) == 0
    assert replace("4111-1111-1111-1111").replace("-", "") == card.replace(" ", "")
    iban = replace("GB82 WEST 1234 5698 7654 32").replace(" ", "")
    assert iban[:2] == "GB" and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    day = replace("2021-02-28")
    assert re.fullmatch(r"\d{4}-\d\d-\d\d", day) and replace("28.02.2021") == ".".join(reversed(day.split("-")))
    assert replace("2021-02-30 99.2021") == "2021-02-30 99.2021"
    text = "Write Ann.Lee@mail.example.com or +1 (212) 555-0199, 10.20.30.40; ann.lee@MAIL.example.com"
    new, kinds = pseudonyms.pseudonymise(text, permute)
    assert sorted(kinds) == ["email", "email", "ip", "phone"]
    mails = [new[a:b] for a, b in pseudonyms.addresses(new)]
    assert mails[0].lower() == mails[1].lower() != "ann.lee@mail.example.com"
    assert "555-0199" not in new and "10.20.30.40" not in new
    assert replace("Section 3.1 of 12 pages, 2 x 4") == "Section 3.1 of 12 pages, 2 x 4"


def test_ibans_end_before_following_words():
    permute = pseudonyms.Permutation(b"key")
    replace = lambda text: pseudonyms.pseudonymise(text, permute)
    iban, card = "ES91 2100 0418 4502 0005 1332", "4111 1111 1111 1111"  # published examples, not real accounts
    new = replace(iban)[0]
    assert new != iban
    for rest in (" EUR", " EUR 2021", " EUR, paid", " IBAN"):
        assert replace(iban + rest) == (new + rest, ["iban"])
    assert replace(iban.replace(" ", "") + " EUR") == (new.replace(" ", "") + " EUR", ["iban"])
    assert replace(f"{iban} {card}") == (f"{new} {replace(card)[0]}", ["iban", "number"])
    assert replace(f"AB12 {card}") == (f"AB12 {replace(card)[0]}", ["number"])
    assert replace(f"AB12 {iban}") == (f"AB12 {new}", ["iban"])
    assert replace("AB12 CDEF GHIJ KLMN") == ("AB12 CDEF GHIJ KLMN", [])


def test_pseudonyms_on_odd_rows(spark):
    rows = [(1, None, None), (2, "", "x"), (3, "a@b.example 4111111111111111 " * 5000, None), (2, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, other string")
    found = {r.doc_id: r for r in pseudonyms.replace_personal_data(docs, b"key").collect()}
    assert found[1].text is None and found[2].text == "" and len(found[3].replaced) == 10_000
    assert "4111111111111111" not in found[3].text


def test_tokens_equal_the_library(spark):
    rng = random.Random(1)
    texts = ["Hello world", "  two  spaces ", "", None, "naïve café 𐍈\n\tx", " ", "aaaaaaaaaaaaaaaaaaaaaaa",
             "word " * 20_000] + ["".join(rng.choice("abcdet  \néüao梦執x.,1𐍈") for _ in range(rng.randint(1, 80)))
                                  for _ in range(400)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = sentencepiece_viterbi.encoded(docs, MODEL).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.tokens == library.encode(texts[r.doc_id] or "") and r.restored
    back = sentencepiece_viterbi.decode(sentencepiece_viterbi.encode(docs, MODEL), MODEL)
    assert {r.doc_id: r.decoded for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}


def tree(spark, rows):
    return spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint, score double, role string, text string")


def test_best_branch_of_each_tree(spark):
    rows = [(1, 1, None, 0.0, "user", "q"), (1, 2, 1, 1.0, "assistant", "weak"), (1, 3, 1, 3.0, "assistant", "good"),
            (1, 4, 3, 2.0, "user", "thanks"), (1, 5, 3, None, "user", "bad"), (2, 1, None, None, "user", None),
            (3, 1, 2, 1.0, "user", "cycle"), (3, 2, 1, 1.0, "user", "cycle"), (4, 9, 8, 1.0, "user", "no parent")]
    found = {r.tree: r for r in reply_trees.format_conversations(tree(spark, rows)).collect()}
    assert set(found) == {1, 2}
    assert found[1].formatted == ("<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\ngood<|im_end|>\n"
                                  "<|im_start|>user\nthanks<|im_end|>\n")
    assert [p.text for p in found[1].pieces if p.loss] == ["good"]
    both = reply_trees.branches(tree(spark, rows), per_tree=9).groupBy("tree", "branch").count().collect()
    assert {(r.tree, r.branch, r["count"]) for r in both} == {(1, 2, 2), (1, 4, 3), (1, 5, 3), (2, 1, 1)}


def test_turns_are_restored(spark):
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|x", "<\\\\||", "", None, "a\n<|im_end|>\n", "<<|", "é" * 9]
    rows = [(c, t, "assistant" if t % 2 else "user\n+ %", odd[(c + t) % len(odd)]) for c in range(4) for t in range(70)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    done = reply_trees.format_conversations(reply_trees.from_turns(turns))
    for r in done.select("tree", reply_trees.read_back(F.col("formatted")).alias("turns")).collect():
        assert [tuple(t) for t in r.turns] == [(role, text or "") for c, _, role, text in rows if c == r.tree]


def test_long_thread_keeps_a_small_plan(spark, capsys):
    rows = [(1, m, m - 1 if m else None, 0.0, "user", str(m)) for m in range(600)]
    path = reply_trees.branches(tree(spark, rows))
    assert sorted((r.position, r.message) for r in path.collect()) == [(p, 599 - p) for p in range(600)]
    capsys.readouterr()
    path.explain()
    assert "Join" not in capsys.readouterr().out  # written parts are read, not joined again


@pytest.fixture(scope="module")
def samples(spark):
    rows = [("the house and the garden of the king", "en"), ("das haus und der garten von dem mann", "de")] * 20
    return spark.createDataFrame([*rows, (None, "en"), ("ohne sprache", None)], "text string, lang string")


def test_page_evidence_is_fused(spark, samples):
    page = lambda lang, text: f'<html lang="{lang}"><body><p>{text}</p></body></html>'
    rows = [(i, f"https://a.example.de/{i}", page("de", "das haus und der mann")) for i in range(20)]
    rows += [(100 + i, f"https://b.example.com/{i}", page("en", "the king and the garden")) for i in range(20)]
    rows += [(50, "https://a.example.de/x", page("de", "zzz")), (51, "https://b.example.com/x", None), (52, None, None),
             (53, "https://a.example.de/y", page("de", "the house and the garden of the king " * 9))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in language_id.identify(pages, samples).collect()}
    assert len(found) == len(rows)
    assert all(found[i].language == "de" and found[100 + i].language == "en" for i in range(20))
    assert found[50].language == "de" and found[51].language == "en" and found[53].language == "en"
    assert 0 < found[52].probability <= 1
    assert language_id.identify(pages.limit(0), samples).count() == 0
    assert {r.language for r in language_id.identify(pages, samples.limit(0)).collect()} == {None}
