"""Near duplicates by a Jaccard join on five-word shingles.

Two documents link when their shingle sets overlap by at least 80 % of their union. The join never
compares all pairs:

- Shingles are ordered from rare to frequent by counts over all documents. Two linked sets share a
  shingle among the first fifth of each, so only those prefixes are joined.
- Sets whose sizes differ too much, whose shared shingle stands too late, or whose bit sketches
  differ in more places than linked sets can, are dropped before any set is read.
- Groups of many near copies would still give a pair for every two members. So each prefix shingle
  first names a hub, the member where it stands earliest, and members are compared with hubs.
  What this connects is not compared again. All other pairs are.

Each remaining pair is verified once on the full sets. Equal sets are one node throughout. Counts
are kept in 2 ** 18 hashed cells: the order stays the same for all documents, which is all the
prefix needs, and frequent shingles still sort last.

Texts that are NULL or without words link with nothing. Rows with equal ids are one document each
but share a component only through their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitas.llm.components import connected_components
from qualitas.llm.row_filter import by_key
from qualitas.llm.shingles import Shingler, mixed
from qualitas.llm.text import packed, unpacked
from qualitas.session import scratch_path, shared_dir

#: Similarity in percent from which two documents link.
SIMILAR = 80
CELL_BITS = 18
SKETCH_LONGS = 16


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, shingler = np.zeros(1 << CELL_BITS, np.int64), Shingler()
    for batch in batches:
        for s in shingler.sets(_texts(batch)):
            np.add.at(counts, (s >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
    cells = np.flatnonzero(counts)
    for at in range(0, len(cells), 1 << 16):
        part = cells[at:at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(counts[part])], ["cell", "n"])


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents have a shingle in each hashed cell: 2 ** 18 numbers whatever the corpus."""
    found = docs.select("text").mapInArrow(_count_cells, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return counts


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), _signed(np.concatenate([np.zeros(0, np.uint64), *parts])))


def with_prefixes(docs: DataFrame) -> DataFrame:
    """Columns doc_id, node (hash of the shingle set, NULL if empty), size, prefix (rarest first) and sketch."""
    frequency = shingle_frequencies(docs)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            nodes, sizes, parts, sketches = [], [], [], []
            for s in shingler.sets(_texts(batch)):
                n = len(s)
                length = n - -(-SIMILAR * n // 100) + 1 if n else 0
                order = np.lexsort((s, frequency[(s >> np.uint64(64 - CELL_BITS)).astype(np.int64)]))
                parts.append(s[order[:length]])
                sketches.append(_sketch(s))
                sizes.append(n)
                nodes.append(_node(s))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), _lists(parts), _lists(sketches)],
                ["doc_id", "node", "size", "prefix", "sketch"])

    schema = docs.select("doc_id").schema.simpleString()[7:-1] + ", node bigint, size int, prefix array<bigint>, sketch array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(prefixes, schema)


def _node(shingles: np.ndarray) -> int | None:
    """One hash for a whole set."""
    return int(mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Per hashed bit, whether an odd number of shingles falls there. Long sets get more bits."""
    bits = max(64 * SKETCH_LONGS, 1 << len(shingles).bit_length())
    counts = np.bincount((mixed(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        full = list(shingler.sets(_texts(batch)))
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(map(_node, full), pa.int64()), _lists(full)], ["node", "own", "shingles"])


def _least_overlap() -> Column:
    """Shared shingles that two linked sets of these sizes have at least."""
    return F.ceil(SIMILAR * (F.col("x.size") + F.col("y.size")) / (100 + SIMILAR))


def _may_link() -> Column:
    """Length and positional filters for two prefix entries of one shingle, places counted from 0."""
    x, y = F.col("x.place"), F.col("y.place")
    most = F.least(x, y) + F.least(F.col("x.size") - x, F.col("y.size") - y)
    long, short = F.greatest("x.size", "y.size"), F.least("x.size", "y.size")
    return (100 * short >= SIMILAR * long) & (most >= _least_overlap())


def _sketches_agree() -> Column:
    """Linked sets differ in few shingles, and each can flip one bit of the sketch."""
    x, y = F.col("x.sketch"), F.col("y.sketch")
    flipped = lambda a, b: F.bit_count(a.bitwiseXOR(b))
    short = sum((flipped(F.get(x, F.lit(k)), F.get(y, F.lit(k))) for k in range(SKETCH_LONGS)), F.lit(0))
    # Sets that can link need at most twice the bits of each other; the longer sketch is folded once.
    longs = F.least(F.size(x), F.size(y))
    folded = lambda a: F.when(F.size(a) == longs, a).otherwise(
        F.zip_with(F.slice(a, 1, longs), F.slice(a, longs + 1, longs), lambda low, high: low.bitwiseXOR(high)))
    long = F.aggregate(F.zip_with(folded(x), folded(y), flipped), F.lit(0), lambda total, n: total + n)
    apart = F.when((F.size(x) == SKETCH_LONGS) & (F.size(y) == SKETCH_LONGS), short).otherwise(long)
    return apart <= F.col("x.size") + F.col("y.size") - 2 * _least_overlap()


def _with_sketches(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches agree."""
    x = nodes.select(F.col("node").alias("a"), F.struct("size", "sketch").alias("x"))
    y = nodes.select(F.col("node").alias("b"), F.struct("size", "sketch").alias("y"))
    return pairs.join(x, "a").join(y, "b").filter(_sketches_agree()).select("a", "b")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough. Sets are made only for texts in a pair."""
    pairs = pairs.checkpoint()
    wanted = nodes.select("node", "doc_id").join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").checkpoint()
    texts, _ = by_key(docs.select("doc_id", "text"), wanted, "doc_id")
    # Rows with one id may hold different texts: the node tells which one is meant.
    sets = texts.join(wanted, "doc_id").select("node", "text").mapInArrow(_full_sets, "node bigint, own bigint, shingles array<bigint>")
    sets = sets.filter("own = node").dropDuplicates(["node"]).checkpoint()
    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(x, "a").join(y, "b").filter(100 * shared >= SIMILAR * (F.size("x") + F.size("y") - shared)).select("a", "b").checkpoint()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked with."""
    shared_dir(docs.sparkSession)
    listed = with_prefixes(docs).checkpoint()
    worded = listed.filter("node is not null")
    nodes = worded.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")).checkpoint()
    entries = worded.select("node", "size", F.posexplode("prefix").alias("place", "shingle"))
    own = Window.partitionBy("shingle")
    shared = entries.withColumns({"low": F.min("node").over(own), "high": F.max("node").over(own)}).filter("low <> high")
    shared = shared.select("shingle", "node", "size", "place").distinct().checkpoint()

    hubs = shared.groupBy("shingle").agg(F.min(F.struct("place", "node", "size")).alias("hub")).select("shingle", "hub.*")
    members = shared.alias("x").join(hubs.alias("y"), "shingle").filter("x.node <> y.node")
    tried = members.filter(_may_link()).select(F.col("x.node").alias("member"), F.col("y.node").alias("hub")).distinct().select(
        "member", "hub", F.least("member", "hub").alias("a"), F.greatest("member", "hub").alias("b")).checkpoint()
    linked = _verified(_with_sketches(tried.select("a", "b").distinct(), nodes), nodes, docs)

    # What hubs connect needs no more links. Pairs with a shingle's own hub are done as well, so only
    # its other members are left, if they aren't connected yet.
    joined = connected_components(linked).withColumnRenamed("component", "hub")
    rest = members.select("x.*").join(joined, "node", "left").withColumn("hub", F.coalesce("hub", "node"))
    open_ = rest.groupBy("shingle").agg(F.min("hub").alias("low"), F.max("hub").alias("high")).filter("low <> high").select("shingle")
    rest = rest.join(open_, "shingle").join(nodes.select("node", "sketch"), "node").checkpoint()
    others = rest.alias("x").join(rest.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node"))
                                  & (F.col("x.hub") != F.col("y.hub")) & _may_link() & _sketches_agree())
    others = others.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")

    groups = connected_components(linked.unionByName(_verified(others, nodes, docs)))
    members = listed.select("doc_id", "node", F.col("size").cast("long").alias("n_shingles")).join(groups, "node", "left")
    group = F.coalesce("component", "node")
    smallest = members.filter("node is not null").groupBy(group.alias("group")).agg(F.min("doc_id").alias("component_id"))
    return members.withColumn("group", group).join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; rows without an id come last.

    Ids may repeat or be NULL, so rows are grouped by a number of their own. It is written with them,
    because Spark could number them differently when it reads them again. Only rows that may be dropped
    are shuffled with their texts.
    """
    path = scratch_path(docs.sparkSession, "numbered-documents")
    packed(docs).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "component_id")
    doc_id = F.col("document.doc_id")
    ranked = rows.select("row", F.struct(doc_id.isNull(), doc_id, "row").alias("rank")).join(groups, "row")
    kept = ranked.groupBy("component_id").agg(F.min("rank").alias("rank")).select("rank.row")
    dropped = ranked.select("row").join(kept, "row", "left_anti").checkpoint()
    doubtful, others = by_key(rows, dropped, "row")
    return unpacked(doubtful.join(dropped, "row", "left_anti").unionByName(others))
