"""Benchmark decontamination with an Aho-Corasick automaton over normalised test items.

Texts are normalised to their words: A-Z in lower case, every other ASCII character but
digits and letters separates words, all non-ASCII characters belong to words. Each run of
``window`` item words is a window; an item of fewer words is one window. A document word
inside an occurrence of a window is hit.

Windows overlap, so an automaton of all of them would hold each item word a dozen times. It
holds the item's words once instead, cut into blocks of half a window: every window contains
a whole block. A document is read once; where a block occurs, the few words on either side
tell which windows occur there too. Matches are counted in words and mapped back to
character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.llm.common import free_name, stored

WINDOW = 13
MIN_SHARE_INVERSE = 20  # contaminated: at least one word in so many is hit
PATTERN_BYTES = 4 << 20  # of item text in one automaton, which takes about 60 times as much memory

# Bytes of UTF-8: A-Z to lower case, ASCII separators to a space, the rest as it is.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isdigit() or 97 <= c <= 122 else 32
                for c in range(256))
RESULT = ("n_words bigint, n_hit bigint, items array<bigint>, "
          "hits array<struct<first_word:int,last_word:int,start:int,end:int>>")


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


def build_automaton(items: list[tuple[int, bytes]], window: int = WINDOW):
    """Blocks of item words, each with its places: (words before, words after, window length) -> items."""
    half, known = (window + 1) // 2, {}
    blocks: dict[bytes, tuple[int, dict[tuple, set[int]]]] = {}
    for item, text in items:
        found = [known.setdefault(w, w) for w in words(text)]
        whole = len(found) < window
        size = len(found) if whole else half
        for i in range(0, len(found) - size + 1, size or 1) if found else ():
            reach = 0 if whole else window - half
            place = (tuple(found[max(0, i - reach):i]), tuple(found[i + size:i + size + reach]),
                     size if whole else window)
            block = b" %b " % b" ".join(found[i:i + size])
            blocks.setdefault(block, (size, {}))[1].setdefault(place, set()).add(item)
    automaton = ahocorasick.Automaton()
    for block, value in blocks.items():
        # Latin-1 gives one character per byte, so bytes can be scanned as text.
        automaton.add_word(block.decode("latin-1"), value)
    automaton.make_automaton()
    return automaton


def _agreeing(a, b) -> int:
    """Number of leading elements that two sequences share."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def _char_spans(text: bytes, runs: list[list[int]]) -> list[dict]:
    """First and last words (inclusive) of hit runs, with code point offsets in the text."""
    inside = np.frombuffer(text.translate(_NORMAL), dtype=np.uint8) != 32
    edge = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # A code point begins at every byte that does not continue one.
    points = np.concatenate([[0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)])
    return [{"first_word": a, "last_word": b, "start": int(points[starts[a]]), "end": int(points[ends[b]])}
            for a, b in runs]


def scan(text: bytes | None, automaton) -> tuple[int, list[list[int]], set[int]]:
    """Number of words, runs of hit words (first, last) and items found."""
    found = words(text)
    runs: list[list[int]] = []
    items: set[int] = set()
    if found and len(automaton):
        line, at, word = (b" %b " % b" ".join(found)).decode("latin-1"), 0, -1
        for end, (size, places) in automaton.iter(line):
            word += line.count(" ", at, end + 1)  # the last word before the space at ``end``
            at = end + 1
            first = word - size
            for (before, after, window), ids in places.items():
                left = _agreeing(reversed(before), reversed(found[max(0, first - len(before)):first]))
                right = _agreeing(after, found[word:word + len(after)])
                if left + size + right >= window:
                    items |= ids
                    runs.append([first - left, word + right - 1])
    return len(found), _merge(runs), items


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       window: int = WINDOW, pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """``docs`` with a last column, the struct ``contamination``: n_words, n_hit, items, hits.

    If ``docs`` has a column of that name already, the new one is called ``contamination_``.
    Null and empty texts have no words and no hits; repeated rows get the same result. A benchmark of more than ``pattern_bytes`` is cut into several automata that read the
    documents one after the other, so a task never holds more than one of them.
    """
    rows = benchmark.where(F.col("text").isNotNull() & F.col(item).isNotNull())
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // pattern_bytes + 1
    cut = F.pmod(F.xxhash64("text"), F.lit(parts))
    mark = free_name(docs, "contamination")
    out_schema = T.StructType([*docs.schema.fields, T.StructField(mark, T._parse_datatype_string(RESULT))])
    marked = docs.withColumn(mark, F.lit(None).cast(f"struct<{_struct(RESULT)}>"))
    for part in range(parts):
        chosen = rows.where(cut == part).select(F.col(item).cast("bigint"), F.col("text").cast("binary")).distinct()
        patterns = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in chosen.collect()])
        source = stored(marked, "decontamination") if part else marked
        marked = source.mapInArrow(_scanner(patterns, text, window), out_schema)
    return marked


def _struct(schema: str) -> str:
    return T._parse_datatype_string(schema).simpleString()[len("struct<"):-1]


def _merge(runs: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _scanner(patterns, text: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(patterns.value, window)
        for batch in batches:
            at = batch.num_columns - 1
            found = []
            for value, before in zip(batch.column(text).cast(pa.binary()), batch.column(at), strict=True):
                raw, before = value.as_py() or b"", before.as_py()
                n, runs, items = scan(raw, automaton)
                if before:
                    runs = _merge(runs + [[h["first_word"], h["last_word"]] for h in before["hits"]])
                    items = items | set(before["items"])
                found.append({"n_words": n, "n_hit": sum(b - a + 1 for a, b in runs), "items": sorted(items),
                              "hits": _char_spans(raw, runs) if runs else []})
            yield batch.set_column(at, batch.schema.field(at), pa.array(found, batch.schema.field(at).type))
    return run


def contaminated(mark: str = "contamination") -> F.Column:
    return (F.col(f"{mark}.n_hit") > 0) & (MIN_SHARE_INVERSE * F.col(f"{mark}.n_hit") >= F.col(f"{mark}.n_words"))

