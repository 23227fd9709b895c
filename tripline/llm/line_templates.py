"""Line dedup with a log-template tree.

Every line is parsed to a fixed depth: first by its number of tokens, then by its leading
tokens, where tokens with a digit count as variable. Below that, a line belongs to the
template of each variant that leaves one quarter of its remaining tokens open, so lines
that differ in numbers, or in a field within one quarter, share a template. A line of few
tokens says too little to have variable fields: its template is its exact text.

A template that occurs in several different texts recurs. Its lines are dropped everywhere
but in one of these texts (that of the smallest hash), so nothing disappears from the
corpus altogether. That holds whatever share of a text its recurring lines make up. Exact
copies of a document are one text here and are left for document-level deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.common import free_name, words_of
from tripline.llm.quality_rules import let

VARIABLE = "[0-9]"  # a token that holds one is variable
LEADING_TOKENS = 2
PARTS = 4
MIN_TOKENS = 5  # shorter lines have no variable fields
OPEN_TOKENS = 12  # lines from this length on may differ in a part beyond their variable tokens


def template_keys(line: Column) -> Column:
    """Hashes of the templates a line belongs to; none for blank lines, which only separate others."""
    def masked(tokens: Column) -> Column:
        variable = F.transform(tokens, lambda t: F.when(t.rlike(VARIABLE), "<*>").otherwise(t))
        return F.when(line.rlike(VARIABLE), variable).otherwise(tokens)

    def keys(tokens: Column) -> Column:
        n = F.size(tokens)
        branch = F.xxhash64(n, *(tokens[i] for i in range(LEADING_TOKENS)))
        width = F.ceil((n - LEADING_TOKENS) / PARTS).cast("int")
        parts = F.array(*(F.xxhash64(F.slice(tokens, LEADING_TOKENS + 1 + width * p, width)) for p in range(PARTS)))
        variants = let(parts, lambda h: F.array(*(
            F.xxhash64(branch, *(F.lit(None) if p == left_out else h[p] for p in range(PARTS)), F.lit(left_out))
            for left_out in range(PARTS))))
        whole = let(parts, lambda h: F.array(F.xxhash64(branch, *(h[p] for p in range(PARTS)))))
        return (F.when(n == 0, F.array().cast("array<bigint>")).when(n < MIN_TOKENS, F.array(F.xxhash64(line)))
                .when(n < OPEN_TOKENS, whole).otherwise(variants))

    return let(let(words_of(line), masked), keys)


def recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """(text_hash, lines): numbers of the lines each text repeats from another text."""
    lines = (docs.where(F.col(text).isNotNull())
             .select(F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line", "body"))
             .select("text_hash", "line", F.explode(template_keys(F.col("body"))).alias("template")))
    recurring = (lines.groupBy("template").agg(F.min("text_hash").alias("home"), F.max("text_hash").alias("last"))
                 .where("home < last").select("template", "home"))
    return (lines.join(recurring, "template").where("text_hash <> home")
            .groupBy("text_hash").agg(F.collect_set("line").alias("lines")))


def drop_recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the lines of recurring templates, with their number in ``dropped_lines``.

    Every row stays, null and empty texts unchanged; rows with equal texts get equal results.
    A text of recurring lines only becomes empty. The new column comes last; it is called
    ``dropped_lines_`` if ``docs`` has a column of that name already.
    """
    own, lines = free_name(docs, "text_hash"), free_name(docs, "lines")
    recurring = recurring_lines(docs, text).select(F.col("text_hash").alias(own), F.col("lines").alias(lines))
    found = docs.select("*", F.xxhash64(text).alias(own)).join(recurring, own, "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(lines, i)), "\n")
    recurs = F.col(lines).isNotNull()
    return found.select(
        *(F.when(recurs, kept).otherwise(F.col(text)).alias(text) if c == text else F.col(c) for c in docs.columns),
        F.when(recurs, F.size(lines)).otherwise(0).alias(free_name(docs, "dropped_lines")))
