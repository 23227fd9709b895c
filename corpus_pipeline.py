"""Corpus pipeline: from raw documents to token ids of clean, distinct text.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the same
columns; the last one returns token ids. ``run`` writes every stage's result below
``spark.checkpoint.dir`` and reads it again, so a lost executor never costs more than its
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import decontamination, line_templates, sentencepiece_viterbi, simhash
from tripline.llm.common import stored, table
from tripline.llm.queries import default_model, judged_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    judged = judged_documents(spark, docs, data_dir)
    return judged.where(F.col(judged.columns[-1])["kept"]).select(docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines of recurring templates out of the texts."""
    return line_templates.drop_recurring_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.one_per_group(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    marked = decontamination.mark_contamination(docs, table(spark, data_dir, "benchmark"))
    return marked.where(~decontamination.contaminated(marked.columns[-1])).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining texts, and whether they decode to the text."""
    return sentencepiece_viterbi.encoded(docs, default_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents in ``data_dir`` that pass all stages."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
