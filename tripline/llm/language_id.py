"""Language identification of web pages by Bayesian fusion of text and page evidence.

Four sources are combined for each page: the likelihood of its words under each language, the
language its markup declares, the suffix of its address, and a prior of its host. What a
declaration or suffix says is learned from the pages themselves, weighted by their text's
posterior. Host priors are smoothed by their domain's, and those by the whole crawl's; a page
does not count towards its own prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.common import stored, words_of

BUCKETS = 1 << 14
MAX_LANGUAGES = 200  # bounds the model that is broadcast: languages x buckets x 8 bytes
WORDS_THAT_COUNT = 30  # words of a text are not independent; longer texts weigh as if they had so many
SMOOTHING = 5.0  # pages that a parent level counts for

_HIDDEN = r"(?is)<(script|style|nav|title)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?[a-z0-9]+;"


def word_buckets(text: Column) -> Column:
    return F.transform(words_of(F.lower(text)), lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))


def fit_words(samples: DataFrame, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and log p(bucket | language), from all texts with a language."""
    counts = (samples.where(F.col(language).isNotNull())
              .select(F.col(language).alias("language"), F.explode(word_buckets(F.col(text))).alias("bucket"))
              .groupBy("language", "bucket").count())
    rows = counts.groupBy("language").agg(F.collect_list(F.struct("bucket", "count")).alias("counts")).orderBy("language")
    found = rows.limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: merge rare ones first")
    table = np.full((len(found), BUCKETS), 0.5)
    for i, row in enumerate(found):
        for bucket, count in row["counts"]:
            table[i, bucket] += count
    return [r["language"] for r in found], np.log(table / table.sum(axis=1, keepdims=True))


def _text_posteriors(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``buckets`` by ``text``, the posterior of each language by the words alone."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.column("buckets"):
                own = row.values.to_numpy() if row.is_valid else np.empty(0, np.int32)
                logs = shared.value[:, own].sum(axis=1) * min(1, WORDS_THAT_COUNT / max(1, len(own)))
                odds = np.exp(logs - logs.max())
                rows.append(odds / odds.sum())
            yield (batch.drop_columns(["buckets"])
                   .append_column("text", pa.array(rows, pa.list_(pa.float64()))))

    kept = pages.drop("buckets")
    return pages.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
                            + ", text array<double>")


def identify(pages: DataFrame, samples: DataFrame, key: str = "page_id", url: str = "url",
             html: str = "html") -> DataFrame:
    """(key, language, probability, text_language, declared, host) of every page.

    Null or empty pages are judged by their address and host, pages without either by the crawl
    as a whole. Repeated rows count as separate pages and get equal results. Without labelled
    samples the language is null.
    """
    address, markup = F.coalesce(F.col(url), F.lit("")), F.coalesce(F.col(html), F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(markup, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})\b""", 1))
    evidence = pages.select(
        F.col(key), host.alias("host"), F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"),
        word_buckets(F.regexp_replace(markup, _HIDDEN, " ")).alias("buckets"))
    languages, model = fit_words(samples)
    if not languages:
        return evidence.select(key, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double")
                               .alias("probability"), F.lit(None).cast("string").alias("text_language"), "declared", "host")
    known = stored(_text_posteriors(evidence, model), "page-languages")
    n = range(len(languages))

    def totals(*by: str) -> DataFrame:
        """Pages per language and group, each page shared out by its text's posterior."""
        return known.groupBy(*by).agg(F.array(*(F.sum(F.col("text")[i]) for i in n)).alias("of_" + by[-1]))

    crawl = known.agg(*(F.sum(F.col("text")[i]) for i in n)).first()
    crawl = [(c or 0.0) + 1 for c in crawl]
    everywhere = [c / sum(crawl) for c in crawl]

    def mixed(own: str, i: int, parent, leave_out: bool) -> Column:
        """Share of language i in a group, smoothed by its parent's share."""
        out = F.col("text") if leave_out else None
        count = F.col(own)[i] - (out[i] if leave_out else 0)
        size = sum((F.col(own)[j] for j in n), F.lit(0.0)) - (1 if leave_out else 0)
        return (F.greatest(count, F.lit(0.0)) + SMOOTHING * parent) / (F.greatest(size, F.lit(0.0)) + SMOOTHING)

    joined = (known.join(totals("host"), "host").join(totals("domain"), "domain")
              .join(totals("suffix"), "suffix").join(totals("declared"), "declared"))
    logs = []
    for i in n:
        prior = mixed("of_host", i, mixed("of_domain", i, everywhere[i], True), True)
        # p(sign | language) is proportional to p(language | sign) / p(language).
        signs = [mixed(sign, i, everywhere[i], True) / everywhere[i] for sign in ("of_suffix", "of_declared")]
        logs.append(sum((F.log(F.greatest(x, F.lit(1e-12))) for x in (F.col("text")[i], prior, *signs)), F.lit(0.0)))
    names = F.array(*(F.lit(name) for name in languages))
    best = lambda values: names[F.array_position(values, F.array_max(values)).cast("int") - 1]
    return (joined.withColumn("logs", F.array(*logs))
            .select(key, best(F.col("logs")).alias("language"),
                    (1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("logs")))).alias("probability"),
                    best(F.col("text")).alias("text_language"), "declared", "host"))
