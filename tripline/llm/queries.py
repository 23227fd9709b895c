"""The training-data jobs over a folder of tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import (
    collocations,
    decontamination,
    discriminant,
    language_id,
    line_templates,
    main_text,
    pseudonyms,
    quality_rules,
    secrets,
    sentencepiece_viterbi,
    simhash,
    whitening,
)
from tripline.llm.common import stored, table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether that contaminates it."""
    marked = decontamination.mark_contamination(
        table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("contamination.items", lambda i: i.cast("string")))
    return marked.select(
        "doc_id", "contamination.n_words", "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"), "contamination.hits")


def judged_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their quality rules; documents labelled good are the trusted ones."""
    trusted = table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality_rules.rule_statistics(docs, quality_rules.log_ratios(docs, trusted))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, n-gram score and verdict of the quality rules for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return judged_documents(spark, docs, data_dir).select("doc_id", "rules.*")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = main_text.with_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four strongest components, with mean 0 and variance 1 on each."""
    return whitening.whiten(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most remarkably."""
    return collocations.collocations(table(spark, data_dir, "documents").select("text", "lang"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template other documents repeat."""
    docs = table(spark, data_dir, "documents")
    return line_templates.drop_recurring_lines(docs).select("doc_id", "text", "dropped_lines")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, by pattern and by randomness."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{secrets.KINDS[k]}")
              for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text("base"), 256).alias("base_sha256"),
                        secrets.spans_text("spans").alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the ids is held out of the fit."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = stored(table(spark, data_dir, "documents").select(
        "doc_id", (remainder == 0).alias("held_out"), discriminant.statistics(F.col("text")).alias("features")),
        "statistics")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = discriminant.fit(docs.where("NOT held_out").join(labels, "doc_id"))
    return discriminant.with_scores(docs, model).select(
        "doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_with_pseudonyms(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with pseudonyms for personal data.

    Without a ``key`` a random one is drawn, so pseudonyms can't be linked between runs.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.replace_personal_data(docs, key or os.urandom(32))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, with words learned from the documents."""
    return language_id.identify(table(spark, data_dir, "pages"), table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece token ids of every document, and whether they decode to its text."""
    return sentencepiece_viterbi.encoded(table(spark, data_dir, "documents").select("doc_id", "text"),
                                         model_file or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
