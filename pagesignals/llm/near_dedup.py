r"""Near-duplicates: banded MinHash candidates, Bayesian pruning, exact confirmation.

A document's set holds its distinct runs of five words (``[^\x20\x09-\x0D]+``,
A-Z lower-cased); a shorter text is one run. Two documents are linked when the
Jaccard similarity of their sets is at least ``THRESHOLD``.

1. Each text gets the minima of 128 hash functions over its set. Texts with the
   same set form one class, which its smallest identifier represents.
2. 32 bands of four minima bring representatives together. At similarity 0.75
   all bands miss a pair with probability 5e-6.
3. Every member of a band's bucket is paired with the bucket's smallest
   identifier. Members that these links don't join yet are compared among each
   other, in tiles of bounded size that also hold their sets. Only pairs that
   reach the threshold there leave a tile, so a large group of texts that are
   similar but below it makes no long list of pairs.
4. The signatures of a pair are compared 16 minima at a time. The pair is
   dropped once the posterior probability of reaching the threshold falls below
   ``MISS``; most unrelated pairs end after the first batch.
5. Remaining pairs are confirmed on the full sets, and connected components of
   the links are found by alternating star contractions.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesignals.llm import bytewords
from pagesignals.llm.bitmap import likely_among
from pagesignals.llm.storage import stored

SHINGLE = 5
PERCENT = 75  # similarity from which documents are linked
HASHES, BANDS, BATCH = 128, 32, 16
#: Probability of dropping a pair that reaches the threshold, for each comparison.
MISS = 1e-5
#: Members of a bucket, and shingles in their sets, that are compared with as many others at once.
TILE, TILE_SHINGLES = 500, 1_000_000
#: Bits of a shingle's hash that tiles compare. Chance matches can only let a pair through.
CODE_BITS = 24

_SKETCH = "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>"


def _multipliers() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array, hasher: bytewords.ByteHasher) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each row, for one block of rows after the other."""
    for _, _, words in bytewords.blocks(texts, bytewords.NOT_BLANK):
        hashes = hasher(words.data, words.start, words.end)
        at, shingles = bytewords.windows(hashes, words.first, SHINGLE)
        cut = np.searchsorted(at, words.first)
        out = []
        for row, n in enumerate(np.diff(words.first)):
            if 0 < n < SHINGLE:
                own = hashes[words.first[row] : words.first[row + 1]]
                out.append(bytewords.windows(own, np.array([0, n]), int(n))[1])
            else:
                out.append(np.unique(shingles[cut[row] : cut[row + 1]]))
        yield out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, multipliers = bytewords.ByteHasher(), _multipliers()
    salts = bytewords.mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        row = 0
        for sets in _sets(batch.column(1), hasher):
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), HASHES), dtype=np.uint32)
            keys = np.zeros((len(sets), 2), dtype=np.uint64)
            if len(full):
                flat = np.concatenate(sets)
                begin = (np.cumsum(sizes) - sizes)[full]
                for k, m in enumerate(multipliers):
                    signature[full, k] = np.minimum.reduceat((flat * m) >> np.uint64(32), begin)
                keys[full, 0] = np.add.reduceat(flat, begin)
                keys[full, 1] = np.add.reduceat(bytewords.mix(flat), begin)
            bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
            bands += salts
            for k in range(HASHES // BANDS):
                bands = bytewords.mix(bands + signature[:, k :: HASHES // BANDS])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(sets)),
                    pa.array(sizes, pa.int64()),
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.array([s.tobytes() for s in signature], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.view(np.int64).ravel())),
                ],
                names=["doc_id", "n_shingles", "set_key", "signature", "bands"],
            )
            row += len(sets)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = bytewords.ByteHasher()
    for batch in batches:
        row = 0
        for sets in _sets(batch.column(1), hasher):
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.ListArray.from_arrays(offsets, pa.array(flat))],
                names=["doc_id", "shingles"],
            )
            row += len(sets)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets, with ``CODE_BITS`` bits of each hash; equal ones stay, so sizes are those of the sets."""
    hasher = bytewords.ByteHasher()
    for batch in batches:
        row = 0
        for sets in _sets(batch.column(1), hasher):
            codes = [(s >> np.uint64(64 - CODE_BITS)).astype(np.uint32).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(codes, pa.binary())], names=["doc_id", "codes"])
            row += len(sets)


@functools.cache
def least_matches(percent: int = PERCENT, miss: float = MISS) -> np.ndarray:
    """For each number of compared minima (16, 32, ...), the fewest equal ones that keep a pair.

    With a uniform prior the similarity's posterior after m of n equal minima is
    Beta(m + 1, n - m + 1); a pair stays while P(similarity >= percent) >= miss.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    above = grid >= percent / 100
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[above].sum() / weight.sum() >= miss:
                out.append(m)
                break
    return np.array(out)


def _plausible(left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which rows of two signature arrays survive all batches of minima."""
    alive = np.arange(len(left))
    equal = np.zeros(len(left), dtype=np.int32)
    for k, m in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
        alive = alive[equal[alive] >= m]
    return alive


def _unpacked(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint32).reshape(-1, HASHES)


def _pruned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    least = least_matches()
    for frame in frames:
        for at in range(0, len(frame), 4096):
            some = frame.iloc[at : at + 4096]
            yield some.iloc[_plausible(_unpacked(some["sig_a"]), _unpacked(some["sig_b"]), least)][["a", "b"]]


def _tile_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Similar pairs between different labels, in tiles of two blocks of a bucket's members.

    The rows of a tile arrive next to each other, but not always in one frame.
    """
    least, rest, seen = least_matches(), None, np.zeros(1 << CODE_BITS, dtype=bool)
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        keys = frame[["band", "i", "j"]].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
        yield _similar_between(frame, [*zip(cuts, cuts[1:])], least, seen)
        rest = frame.iloc[cuts[-1] :]
    if rest is not None and len(rest):
        yield _similar_between(rest, [(0, len(rest))], least, seen)


def _similar_between(frame: pd.DataFrame, tiles: list[tuple[int, int]], least: np.ndarray, seen: np.ndarray) -> pd.DataFrame:
    ids, labels, block, i, j = (frame[c].to_numpy() for c in ("doc_id", "label", "block", "i", "j"))
    signatures, found = _unpacked(frame["signature"]), []
    codes = [np.frombuffer(c, dtype=np.uint32) for c in frame["codes"]]
    sizes = np.array([len(c) for c in codes])
    for begin, end in tiles:
        at = np.arange(begin, end)
        one, two = at[block[at] == i[begin]], at[block[at] == j[begin]]
        for a in one:
            b = two[(labels[two] != labels[a]) & ((ids[two] > ids[a]) | (i[begin] != j[begin]))]
            b = b[_plausible(np.broadcast_to(signatures[a], (len(b), HASHES)), signatures[b], least)]
            if not len(b):
                continue
            seen[codes[a]] = True
            common = np.add.reduceat(seen[np.concatenate([codes[k] for k in b])], np.cumsum(sizes[b]) - sizes[b], dtype=np.int64)
            seen[codes[a]] = False
            b = b[100 * common >= PERCENT * (sizes[a] + sizes[b] - common)]
            found += [(min(ids[a], x), max(ids[a], x)) for x in ids[b]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with the given distinct identifiers; few other texts are moved for it."""
    return likely_among(docs, ids, ["doc_id"]).select("doc_id", "text").join(ids, "doc_id")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    pairs = stored(pairs.distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_texts_of(docs, wanted).mapInArrow(_shingles, "doc_id long, shingles array<long>"), "sets")
    both = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
        .withColumn("common", F.size(F.array_intersect("sa", "sb")))
    )
    union = F.size("sa") + F.size("sb") - F.col("common")
    return stored(both.where(100 * F.col("common") >= PERCENT * union).select("a", "b").distinct(), "links")


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of every document in ``links`` (a, b).

    Alternates two contractions until nothing changes: each node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The rounds grow with the logarithm of the longest chain.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = (
            both.join(_least_neighbour(both), "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        )
        large = large.where("u != v").distinct()
        small = large.join(_least_neighbour(large), "u")
        edges = stored(
            small.select("u", F.col("least").alias("v"))
            .union(small.select(F.col("v").alias("u"), F.col("least").alias("v")))
            .where("u != v").distinct(),
            "edges",
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id and kept.

    ``component_id`` is the smallest identifier that links lead to, the row's own
    included; ``kept`` marks that row. Texts without words have no shingles and
    no links. Rows that share an identifier count as one node of the graph. Rows
    with a null identifier have no links and are kept.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(docs.mapInArrow(_sketch, _SKETCH), "sketches")
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(linkable.groupBy("set_key").agg(F.min("doc_id").alias("head")), "classes")
    heads = linkable.join(classes.select("set_key", F.col("head").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    signatures = heads.select("doc_id", "signature")

    members = heads.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    buckets = stored(members.join(shared.select("band", "pivot"), "band"), "buckets")

    def signed(pairs: DataFrame) -> DataFrame:
        return pairs.join(signatures.select(F.col("doc_id").alias("a"), F.col("signature").alias("sig_a")), "a").join(
            signatures.select(F.col("doc_id").alias("b"), F.col("signature").alias("sig_b")), "b")

    to_pivot = buckets.where("pivot != doc_id").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _confirmed(signed(to_pivot).mapInPandas(_pruned, "a long, b long"), docs)

    # Members whose links already lead to one document need no comparison with each other.
    joined = stored(components(links), "joined")
    labelled = buckets.join(joined, "doc_id", "left").select(
        "band", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("label"))
    undecided = labelled.groupBy("band").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.ceil(F.greatest(F.count(F.lit(1)) / TILE, F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("blocks"),
    ).where("low < high")
    left = stored(labelled.join(undecided.select("band", "blocks"), "band"), "undecided")
    codes = _texts_of(docs, left.select("doc_id").distinct()).mapInArrow(_codes, "doc_id long, codes binary")
    dealt = (
        left
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", "doc_id", "label", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(signatures.join(codes, "doc_id"), "doc_id")
    )
    tiles = dealt.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    more = _confirmed(tiles.mapInPandas(_tile_pairs, "a long, b long"), docs)

    found = components(joined.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).union(more))
    roots = classes.join(found.withColumnRenamed("doc_id", "head"), "head", "left").select(
        "set_key", F.coalesce("component_id", "head").alias("root"))
    own = sketches.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")))
    return own.join(roots, "set_key", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce(F.col("root") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without those that :func:`near_duplicates` doesn't keep."""
    dropped = near_duplicates(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
