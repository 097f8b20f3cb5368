"""Repeated rounds over a large link graph, as matrix products on blocks of nodes.

Nodes are dealt into blocks of even size. What belongs to a block, its links and the values of its
nodes, is one record keyed by the block, so that joins by block move nothing. A round sends one number
per linked node and pair of blocks, however many links lead to a node, and thus costs a shuffle of at
most one number per link. The driver sees only a few sums per block.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesignals.session import checkpoint_dir, written

#: Nodes and links in a block, about.
BLOCK = 50_000
#: A node's number is its block times 2 ** PLACE_BITS plus its place there, as ``monotonically_increasing_id`` gives it.
PLACE_BITS = 33


def numbered(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(node, id)`` of every node, and the edges between ids as ``(src, dst)``."""
    blocks = 1 + (vertices.count() + edges.count()) // BLOCK
    ids = written(vertices.select("node").repartition(blocks, "node").select("node", F.monotonically_increasing_id().alias("id")))
    links = (
        edges.join(ids.select(F.col("node").alias("src"), F.col("id").alias("_s")).hint("merge"), "src")
        .join(ids.select(F.col("node").alias("dst"), F.col("id").alias("_d")).hint("merge"), "dst")
        .select(F.col("_s").alias("src"), F.col("_d").alias("dst"))
    )
    return ids, written(links)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each batch as one binary value per block of sources."""
    for batch in batches:
        links = np.stack([column.to_numpy() for column in batch.columns])
        block = links[0] >> PLACE_BITS
        found = np.unique(block)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int64()), pa.array([links[:, block == b].tobytes() for b in found], pa.binary())], ["block", "links"]
        )


def _links(size: int, packed: list[bytes]) -> dict:
    """The links from a block's nodes.

    size: nodes of the block; source: per link, the place of its source; target: per link, which of
    the targets it leads to; targets: the distinct ones, as blocks in order with the places in each.
    """
    links = np.concatenate([np.empty((2, 0), np.int64), *(np.frombuffer(p, np.int64).reshape(2, -1) for p in packed)], axis=1)
    source, target = links[:, np.lexsort(links)]
    ends, target = np.unique(target, return_inverse=True)
    blocks, begin = np.unique(ends >> PLACE_BITS, return_index=True)
    places = np.split(ends & (2**PLACE_BITS - 1), begin[1:])
    return {"size": size, "source": source & (2**PLACE_BITS - 1), "target": target, "targets": list(zip(blocks.tolist(), places))}


def _asked(block: int, links: dict, values: list) -> list[tuple]:
    """The values that other blocks' links lead to, for those blocks."""
    return [(to, (block, values[0][places])) for to, places in links["readers"]]


def _totals(links: dict, messages: list) -> np.ndarray:
    """For each node of a block, the sum of the values that its links lead to."""
    found = np.concatenate([np.empty(0), *(m[1] for m in sorted(messages, key=lambda m: m[0]))])
    return np.bincount(links["source"], found[links["target"]], links["size"])


def _sums(block: int, links: dict, values: np.ndarray) -> list[tuple]:
    """For each block that links lead to, the sums of their sources' values."""
    ends = np.cumsum([len(places) for _, places in links["targets"]], dtype=int)
    totals = np.bincount(links["target"], values[links["source"]], ends[-1] if len(ends) else 0)
    return [(to, (block, places, part)) for (to, places), part in zip(links["targets"], np.split(totals, ends[:-1]))]


class LinkRounds:
    """Products of a graph's link matrix with values of its nodes.

    ``ids`` and ``links`` come from :func:`numbered`. Values are records ``(block, array)``, whose last
    axis are the block's nodes.
    """

    def __init__(self, ids: DataFrame, links: DataFrame):
        self.spark = ids.sparkSession
        checkpoint_dir(self.spark)
        found = dict(ids.groupBy(F.shiftright("id", PLACE_BITS)).count().collect())
        self.sizes = sizes = [found.get(b, 0) for b in range(max(found, default=0) + 1)]
        self.nodes = sum(sizes)
        packed = links.select("src", "dst").mapInArrow(_packed, "block long, links binary").rdd.map(lambda r: (r[0], bytes(r[1])))
        own = self._dealt(packed, lambda b, rows: _links(sizes[b], rows)).persist(StorageLevel.MEMORY_AND_DISK)
        asked = own.flatMap(lambda kv: [(to, (kv[0], places)) for to, places in kv[1]["targets"]])
        readers = self._dealt(asked, lambda b, rows: sorted(rows, key=lambda m: m[0]))
        self.links = self.joined(own, readers, lambda b, links, readers: [(b, {**links, "readers": readers[0]})]).persist(StorageLevel.MEMORY_AND_DISK)
        self.links.count()
        own.unpersist()

    def _dealt(self, records: RDD, use: Callable[[int, list], object]) -> RDD:
        """One record for every block, made from all records sent to it."""
        return records.partitionBy(len(self.sizes)).mapPartitionsWithIndex(lambda b, rows: [(b, use(b, [v for _, v in rows]))], preservesPartitioning=True)

    def joined(self, one: RDD, others: RDD, use: Callable[[int, object, list], list], sends: bool = False) -> RDD:
        """What ``use`` makes of each block's record in ``one`` and its records in ``others``.

        Both are dealt by block, so the union puts a block's records into one partition, first those of ``one``.
        ``sends``: the results are for other blocks.
        """

        def of_block(block: int, rows: Iterator[tuple]) -> list:
            first, *rest = (v for _, v in rows)
            return use(block, first, rest)

        both = one.union(others)
        if both.getNumPartitions() != len(self.sizes):
            raise ValueError("the records are not dealt by block")
        return both.mapPartitionsWithIndex(of_block, preservesPartitioning=not sends)

    def _added(self, sent: RDD) -> RDD:
        sizes = self.sizes

        def total(block: int, messages: list) -> np.ndarray:
            out = np.zeros(sizes[block])
            for _, places, part in sorted(messages, key=lambda m: m[0]):
                out[places] += part
            return out

        return self._dealt(sent, total)

    def equal(self, value: float) -> RDD:
        """The same value for every node."""
        return self.links.mapValues(lambda links: np.full(links["size"], value))

    def along(self, values: RDD, shared: bool = False) -> RDD:
        """For every node, the sum of the values of nodes that link to it; ``shared``: divided among their links."""

        def sent(block: int, links: dict, values: list) -> list:
            parts = np.maximum(np.bincount(links["source"], minlength=links["size"]), 1) if shared else 1
            return _sums(block, links, values[0] / parts)

        return self._added(self.joined(self.links, values, sent, sends=True))

    def against(self, values: RDD) -> RDD:
        """For every node, the sum of the values of nodes that it links to."""
        asked = self.joined(self.links, values, _asked, sends=True).partitionBy(len(self.sizes))
        return self.joined(self.links, asked, lambda b, links, messages: [(b, _totals(links, messages))])

    def both_ways(self, values: RDD) -> RDD:
        """:meth:`against`, then :meth:`along`."""
        asked = self.joined(self.links, values, _asked, sends=True).partitionBy(len(self.sizes))
        return self._added(self.joined(self.links, asked, lambda b, links, messages: _sums(b, links, _totals(links, messages)), sends=True))

    def frame(self, values: RDD, names: list[str]) -> DataFrame:
        """``(id, *names)`` of all nodes from records with one row of values per name."""
        rows = values.flatMap(lambda kv: zip(range(kv[0] << PLACE_BITS, (kv[0] << PLACE_BITS) + kv[1].shape[1]), *kv[1].tolist()))
        return written(self.spark.createDataFrame(rows, "id long, " + ", ".join(f"{n} double" for n in names), verifySchema=False))

    def release(self) -> None:
        self.links.unpersist()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
