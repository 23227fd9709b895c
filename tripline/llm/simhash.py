"""SimHash near-duplicate groups with a bit-sliced Hamming comparison.

A document's fingerprint has 64 bits; bit b is set if more than half of its word
shingles have bit b set in their XXH64 (seed 42). Documents whose fingerprints differ in
at most ``radius`` bits are linked, and linked documents form one group.

Distinct fingerprints only are compared. They are cut into radius + 2 bit ranges; two
fingerprints within the radius agree on two ranges at least, so every pair of ranges
gives one bucket key and no link is missed. Buckets are compared with bit planes: plane
b holds bit b of all fingerprints of the block, carry-save counters add up the distances
to one fingerprint for the whole block at once, and the block is left as soon as every
distance exceeds the radius. Large buckets are cut into blocks that are compared pairwise
in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.common import stored
from tripline.llm.components import components

SHINGLE_WORDS = 3
RADIUS = 2
BLOCK = 2048  # fingerprints of a bucket that one task compares with each other

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a UTF-8 text; 0 without words."""
    words = (text or b"").lower().split()  # bytes.lower() changes A-Z only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    columns = hashes.astype("<u8").view(np.uint8).reshape(n, 8).T
    set_in = np.concatenate([np.bincount(c, minlength=256) @ _BITS for c in columns])
    return int.from_bytes(np.packbits(2 * set_in > n, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            signed = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key), F.col(text).cast("binary"))
            .mapInArrow(run, f"`{key}` {kind}, fingerprint bigint"))


def links(values: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Edges (i, j) that connect exactly the fingerprints reachable within ``radius`` steps."""
    n = len(values)
    if n < 2:
        return []
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0)
    varying = np.flatnonzero((ones > 0) & (ones < n))  # planes on which all agree add no distance
    packed = np.packbits(bits[:, varying].T, axis=1, bitorder="little")
    planes = [int.from_bytes(p.tobytes(), "little") for p in packed]
    bits = bits[:, varying].tolist()
    full = (1 << n) - 1
    # Counters start so that the distance radius + 1 carries out of the highest one.
    width = (radius + 1).bit_length()
    start = [full if (2**width - 1 - radius) >> k & 1 else 0 for k in range(width)]

    def near(i: int, among: int) -> int:
        counters, own = start.copy(), bits[i]
        for plane, bit in zip(planes, own, strict=True):
            carry = plane ^ full if bit else plane
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            among &= ~carry
            if not among:
                break
        return among

    found, unseen = [], full
    for root in range(n):
        if not unseen >> root & 1:
            continue
        unseen ^= 1 << root
        waiting = [root]
        while waiting and unseen:
            reached = near(waiting.pop(), unseen)
            unseen ^= reached
            while reached:
                low = reached & -reached
                found.append((root, low.bit_length() - 1))
                waiting.append(found[-1][1])
                reached ^= low
    return found


def _bucket_edges(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for row in batch.column(0):
            members = row.values
            nodes = members.field("node").to_numpy()
            prints = members.field("fingerprint").to_numpy().view(np.uint64)
            edges += [(nodes[i], nodes[j]) for i, j in links(prints, radius)]
        pairs = np.array(edges, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def fingerprint_links(nodes: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Edges (a, b) between the nodes of (node, fingerprint), one row per distinct fingerprint."""
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    ranges = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(ranges, 2)]
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)))
    keyed = nodes.select("node", "fingerprint", F.explode(keys).alias("key")).select(
        "node", "fingerprint", "key.pair", "key.bits")
    shared = keyed.groupBy("pair", "bits").count().where("count > 1")
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    groups = (keyed.join(shared, ["pair", "bits"])
              .select("pair", "bits", F.explode(cells).alias("cell"), F.struct("node", "fingerprint").alias("member"))
              .groupBy("pair", "bits", "cell").agg(F.collect_list("member").alias("members")))
    return (groups.where("size(members) > 1").select("members")
            .mapInArrow(lambda batches: _bucket_edges(batches, radius), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(key, fingerprint, component_id) of every row; component_id is the group's smallest key.

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows
    share their group. A row without a key gets its group's id, null if no row of the group
    has a key.
    """
    prints = stored(with_fingerprints(docs, key, text, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "nodes")
    known = nodes.where("node IS NOT NULL")
    # One key may stand on several fingerprints (repeated keys): its rows are one node then.
    groups = components(fingerprint_links(known, radius))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep one row of each near-duplicate group: that of the smallest key.

    Rows without a key can't be told apart by it and all stay.
    """
    groups = near_duplicate_groups(docs, key, text, shingle_words, radius)
    keep = groups.where("component_id IS NOT NULL").select(F.col("component_id").alias(key)).distinct()
    kept = docs.join(keep, key, "left_semi").dropDuplicates([key])
    return kept.unionByName(docs.where(F.col(key).isNull()))
