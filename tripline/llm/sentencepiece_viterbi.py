"""SentencePiece encoding and decoding with a batched numpy Viterbi search.

Texts are cut into words at their spaces, and new words of equal length advance together
through one search: hashes of all substrings that end at a position probe the sorted keys
of the vocabulary's pieces, and the best piece per word is stored as a backpointer.

For a vocabulary of byte-pair merges the search has to return what the merges would give.
A piece may follow another one only if merging their joint text keeps them apart
(``_apart``); this leaves exactly one piece for each prefix of a word, so the maximum over
the allowed pieces finds the model's own encoding.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.llm.common import free_name

SPACE = "▁"
CACHED_WORDS = 600_000  # words a Python worker remembers before it starts afresh
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = 1 << 30
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class Keys:
    """Sorted 64-bit keys with a value each. A bit table turns most other keys away early."""

    def __init__(self, values: dict[int, int], mix: int = 1):
        self.mix = np.uint64(mix)
        self.keys = np.array(sorted(values), dtype=np.uint64)
        self.values = np.array([values[k] for k in self.keys.tolist()])
        self.used = np.zeros(1 << 22, dtype=bool)
        self.used[(self.keys * self.mix) >> np.uint64(42)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``keys`` that are present, and their values."""
        rows = np.flatnonzero(self.used[(keys * self.mix) >> np.uint64(42)])
        asked = keys[rows]
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        same = self.keys[at] == asked
        return rows[same], self.values[at[same]]


class Pieces:
    """The pieces of a model, numbered by merge priority, then the single characters."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.vocab_size())
        self.texts = [model.id_to_piece(i) for i in size]
        special = {i for i in size if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = [i for i in size if model.is_byte(i)]
        plain = [i for i in size if i not in special and not model.is_byte(i)]
        if len(byte_ids) != 256 or any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", self.texts[i]) for i in plain):
            raise ValueError("the model must have byte pieces, and spaces only at the start of pieces")
        self.outputs = [b"" if i in special else self.texts[i].replace(SPACE, " ").encode() for i in size]
        for value, i in enumerate(byte_ids):
            self.outputs[i] = bytes([value])
        self.byte_ids = byte_ids
        merged = sorted((i for i in plain if len(self.texts[i]) > 1), key=lambda i: -model.get_score(i))
        self.score = {self.texts[i]: -model.get_score(i) for i in merged}
        self.id_of = {self.texts[i]: i for i in plain}
        self._number(merged)

    def _number(self, merged: list[int]) -> None:
        texts = [self.texts[i] for i in merged]
        letters = sorted(set("".join(texts)))
        number = {t: n for n, t in enumerate([*texts, *letters])}
        total = len(number) + 1  # the last number stands for every other character
        self.n_merged, self.other = len(texts), total - 1
        self.ids = np.array([self.id_of.get(t, -1) for t in number] + [-1])
        self.made = np.array([*range(len(texts)), *[-1] * (len(letters) + 1)])
        self.left, self.right = np.full(total, -1), np.full(total, -1)
        pairs, usable = {}, []
        for n, text in enumerate(texts):
            parts, last = self.merge(text)
            if len(parts) == 1:  # else no sequence of merges gives this piece
                usable.append(n)
                self.left[n], self.right[n] = number[last[0]], number[last[1]]
            for cut in range(1, len(text)):
                a, b = number.get(text[:cut]), number.get(text[cut:])
                if a is not None and b is not None:
                    pairs[a * total + b] = n
        self.total = total
        self.pairs = Keys(pairs, int(_BASE))
        self.longest = max(map(len, texts))
        self.pieces = Keys({self._hash(texts[n]): n for n in usable})
        points = np.array([ord(c) for c in letters])
        self.letters, self.first_letter = points, len(texts)

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for c in text:
            value = (value * int(_BASE) + ord(c)) & 0xFFFFFFFFFFFFFFFF
        return value

    def merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Pieces after all merges, best score first and from the left at a tie; the last merge."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if both in self.score:
                    heapq.heappush(heap, (self.score[both], i, both))

        for i in range(len(text)):
            offer(i)
        last = None
        while heap:
            _, i, both = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != both:
                continue
            last = (parts[i], parts[j])
            parts[i], parts[j] = both, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None], last

    def _apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether merging the joint text of pieces x and y gives x and y again.

        Follows the pieces at the border back through the merges that made them: at no time
        may a merge across the border have been due before the border's pieces changed.
        """
        apart, rows = np.ones(len(x), dtype=bool), np.arange(len(x))
        until_x = until_y = np.full(len(x), _NEVER)
        while len(rows):
            at, due = self.pairs.find((x * self.total + y).astype(np.uint64))
            crossed = at[(due < until_x[at]) & (due <= until_y[at])]
            apart[rows[crossed]] = False
            made_x, made_y = self.made[x], self.made[y]
            go = (made_x >= 0) | (made_y >= 0)
            go[crossed] = False
            undo_x = made_x > made_y  # equal merges go from left to right, so the right one is undone first
            until_x, until_y = np.where(undo_x, made_x, until_x)[go], np.where(undo_x, until_y, made_y)[go]
            x, y, rows = np.where(undo_x, self.right[x], x)[go], np.where(undo_x, y, self.left[y])[go], rows[go]
        return apart

    def encode_equal(self, words: list[str]) -> list[bytes]:
        """Ids (little-endian int32) of different words of one length."""
        length, n = len(words[0]), len(words)
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(n, length).T
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        single = np.where(self.letters[at] == points, at + self.first_letter, self.other)
        prefix = np.zeros((length + 1, n), dtype=np.uint64)
        for j in range(length):
            prefix[j + 1] = prefix[j] * _BASE + points[j]
        power = np.cumprod(np.full(self.longest + 1, _BASE, dtype=np.uint64))
        best = np.full((length + 1, n), -1)  # piece that ends the encoding of each prefix
        start = np.zeros((length + 1, n), dtype=np.int64)
        every = np.arange(n)
        for end in range(1, length + 1):
            open_rows = every  # longest pieces first; a word whose piece is found needs no other
            for begin in range(max(0, end - self.longest), end - 1):
                at, piece = self.pieces.find(
                    prefix[end, open_rows] - prefix[begin, open_rows] * power[end - begin - 1])
                if begin and len(at):
                    fits = self._apart(best[begin, open_rows[at]], piece)
                    at, piece = at[fits], piece[fits]
                if len(at):
                    best[end, open_rows[at]], start[end, open_rows[at]] = piece, begin
                    open_rows = np.delete(open_rows, at)
            best[end, open_rows], start[end, open_rows] = single[end - 1, open_rows], end - 1
        # All words follow their backpointers at once; the ids fill each row from its end.
        ids = np.zeros((n, length), dtype="<i4")
        end, used = np.full(n, length), np.zeros(n, dtype=np.int64)
        rows = every
        while len(rows):
            used[rows] += 1
            ids[rows, length - used[rows]] = self.ids[best[end[rows], rows]]
            end[rows] = start[end[rows], rows]
            rows = rows[end[rows] > 0]
        data, width = ids.tobytes(), 4 * length
        found = [data[stop - 4 * k:stop] for stop, k in zip(range(width, width * n + 1, width), used.tolist(), strict=True)]
        for i in np.flatnonzero((ids < 0).any(axis=1)).tolist():
            found[i] = self._with_bytes(words[i], best[:, i], start[:, i])
        return found

    def _with_bytes(self, word: str, best: np.ndarray, start: np.ndarray) -> bytes:
        """Ids of a word with characters that the vocabulary spells as bytes."""
        parts, end = [], len(word)
        while end:
            begin, known = start[end], self.ids[best[end]]
            parts.append([known] if known >= 0 else self._spelled(word[begin:end]))
            end = begin
        return np.array([i for part in reversed(parts) for i in part], dtype="<i4").tobytes()

    def _spelled(self, part: str) -> list[int]:
        own = self.id_of.get(part)
        return [own] if own is not None else [self.byte_ids[b] for b in part.encode()]

    def learn(self, words: set[str], known: dict[str, bytes]) -> None:
        """Add the encodings of new words to ``known``."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            if word.startswith(SPACE * 2):  # pieces of spaces share one score, which only merging settles
                ids = [i for part in self.merge(word)[0] for i in self._spelled(part)]
                known[word] = np.array(ids, dtype="<i4").tobytes()
            else:
                by_length.setdefault(len(word), []).append(word)
        for equal in by_length.values():
            for i in range(0, len(equal), 8192):
                known.update(zip(equal[i:i + 8192], self.encode_equal(equal[i:i + 8192]), strict=True))

    def encode(self, texts: list[str | None], known: dict[str, bytes]) -> list[np.ndarray]:
        """Token ids per text. ``known`` keeps words between calls."""
        def words(text: str | None) -> list[str]:
            return _CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []

        # Texts are cut twice, as their distinct words take far less memory than their word lists.
        seen: set[str] = set()
        for text in texts:
            seen.update(words(text))
        new = seen.difference(known)
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = seen
        self.learn(new, known)
        return [np.frombuffer(b"".join(map(known.__getitem__, words(t))), dtype="<i4") for t in texts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; the space that encoding puts first is taken off."""
        text = b"".join(map(self.outputs.__getitem__, ids.tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with the token ids of every whole text in ``tokens``; null and empty texts have none."""
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            found = pieces.value.encode(batch.column(text).to_pylist(), known)
            yield batch.append_column("tokens", _lists(found))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("tokens", T.ArrayType(T.IntegerType()))]))


def decode(tokens: DataFrame, model_file: str, column: str = "tokens") -> DataFrame:
    """``tokens`` with the text of the token ids in ``decoded``."""
    pieces = tokens.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [pieces.value.decode(row.values.to_numpy()) if row.is_valid else None
                     for row in batch.column(column)]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields, T.StructField("decoded", T.StringType())]))


def _lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else [], pa.int32()))


def encoded(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """The other columns of ``docs``, followed by ``tokens``, ``n_tokens`` and ``restored``.

    A new column whose name ``docs`` uses already gets an underscore appended.
    ``restored`` says whether decoding the ids gives the whole text back exactly. Both
    directions run in one pass, so a text travels to Python once and not back.
    """
    tokens, restored = free_name(docs, "tokens"), free_name(docs, "restored")
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            texts = batch.column(text).to_pylist()
            found = pieces.value.encode(texts, known)
            same = [pieces.value.decode(ids) == (t or "") for ids, t in zip(found, texts, strict=True)]
            yield (batch.drop_columns([text]).append_column(tokens, _lists(found))
                   .append_column(restored, pa.array(same, pa.bool_())))

    fields = [f for f in docs.schema.fields if f.name != text]
    made = [T.StructField(tokens, T.ArrayType(T.IntegerType())), T.StructField(restored, T.BooleanType())]
    return (docs.mapInArrow(run, T.StructType([*fields, *made]))
            .select(*(f.name for f in fields), tokens, F.size(tokens).alias(free_name(docs, "n_tokens")), restored))
