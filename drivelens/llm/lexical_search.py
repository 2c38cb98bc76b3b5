"""Rank documents for search items by the words they share, with a prefix tree of documents.

Only the words that occur in any item matter. Each document is restricted to those, in the order of
how many documents hold them, so documents that share their most frequent words share a path from the
root of a tree. A part of the tree keeps, for each word, the highest number of occurrences in any of its
documents, and the smallest length norm: together they bound the score that any document below can
reach. An item's search goes down into the most promising part first, and skips parts that cannot beat
the documents found so far.

Every task builds trees of bounded size over its share of the documents, and Spark merges the best
documents of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelens.llm.text import ascii_lower, find_words, ragged, row_slices, span_hashes
from drivelens.sources.tables import saved

TOP = 50
LEAF_DOCS = 48

# Words of items that are searched in one pass over the corpus, and restricted words in one tree.
ITEM_TERMS = 1 << 20
TREE_TERMS = 1 << 18

# Words are made of digits, ASCII letters and all other characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row and hash of every word of some texts, and each text's number of words."""
    lower = ascii_lower(data)
    words = find_words(lower, offsets, _BETWEEN)
    return words.doc, span_hashes(lower, words.start, words.end), np.diff(words.first)


def _item_terms(items: DataFrame) -> DataFrame:
    """item_id, item (a key for its text), n_terms and terms (distinct hashes) of every distinct item."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in row_slices(batch.column("text")):
                row, hashes, _ = _terms(data, offsets)
                own = [np.unique(part) for part in np.split(hashes, np.searchsorted(row, np.arange(1, high - low)))]
                terms = [batch.column(name).slice(low, high - low) for name in ("item_id", "item")]
                terms += [pa.array([len(x) for x in own], pa.int64()), pa.array([x.tobytes() for x in own], pa.binary())]
                yield pa.RecordBatch.from_arrays(terms, ["item_id", "item", "n_terms", "terms"])

    keyed = items.select(F.col("item_id").cast("long").alias("item_id"), F.xxhash64("text").alias("item"), F.col("text").cast("binary").alias("text"))
    return keyed.distinct().mapInArrow(found, "item_id long, item long, n_terms long, terms binary")


def _restrict(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """doc_id and n (words) of every document with words, and its known words: places in `known` and occurrences."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def restricted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for low, high, data, offsets in row_slices(batch.column("text")):
                row, hashes, n = _terms(data, offsets)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                key, tf = np.unique(row[hit] * len(known) + place[hit], return_counts=True)
                cuts = np.searchsorted(key, np.arange(1, high - low) * len(known))
                terms = [x.tobytes() for x in np.split((key % len(known)).astype(np.int32), cuts)]
                counts = [x.tobytes() for x in np.split(tf.astype(np.int64), cuts)]
                part = {"doc_id": batch.column("doc_id").slice(low, high - low), "n": n, "terms": pa.array(terms, pa.binary()), "tf": pa.array(counts, pa.binary())}
                yield pa.RecordBatch.from_pydict(part).filter(pa.array(n > 0))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(restricted, "doc_id long, n long, terms binary, tf binary")


def _document_counts(restricted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each known word occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "df": total[held]})

    out = np.zeros(n_terms, np.int64)
    for row in restricted.select("terms").mapInArrow(counted, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row["term"]] = row["df"]
    return out


class DocumentTree:
    """A prefix tree over documents that are restricted to some words.

    `terms` has the words of all documents, each document's in the same overall order, `tf` their
    occurrences, `sizes` the number of words of each document (at least one), and `norm` its length norm.
    Small neighbouring branches share a leaf.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray, norm: np.ndarray, leaf_docs: int = LEAF_DOCS):
        edges = np.append(0, np.cumsum(sizes))
        paths = terms.astype(">u4").tobytes()
        order = np.array(sorted(range(len(ids)), key=lambda i: paths[4 * edges[i] : 4 * edges[i + 1]]), np.int64)
        row, at = ragged(sizes[order])
        at += edges[order][row]
        self.ids, self.norm, self.terms, self.tf = ids[order], norm[order], terms[at], tf[at]
        self.first = np.append(0, np.cumsum(sizes[order]))
        self.value = term_value(self.tf, self.norm[row])
        self.low, self.high, self.parent, self.children = [0], [len(ids)], [-1], []
        self._grow(leaf_docs)
        self._summarise()

    def _grow(self, leaf_docs: int) -> None:
        node = 0
        while node < len(self.low):
            low, high = self.low[node], self.high[node]
            cuts = self._branches(low, high, leaf_docs) if high - low > leaf_docs else [low, high]
            born = range(len(self.low), len(self.low) + len(cuts) - 1) if len(cuts) > 2 else range(0)
            self.children.append(born)
            if born:
                self.low += cuts[:-1]
                self.high += cuts[1:]
                self.parent += [node] * len(born)
            node += 1

    def _branches(self, low: int, high: int, leaf_docs: int) -> list[int]:
        """Where to cut a run of documents: at their first different word, keeping small branches together."""
        a, b = (self.terms[self.first[i] : self.first[i + 1]] for i in (low, high - 1))
        n = min(len(a), len(b))
        apart = np.flatnonzero(a[:n] != b[:n])
        depth = int(apart[0]) if len(apart) else n
        at = self.first[low:high] + depth
        word = np.where(at < self.first[low + 1 : high + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        out = [low]
        edges = [*(np.flatnonzero(np.diff(word)) + low + 1).tolist(), high]
        for edge, following in pairwise([*edges, high + leaf_docs + 1]):
            if following - out[-1] > leaf_docs:
                out.append(edge)
        return out

    def _summarise(self) -> None:
        """Highest occurrences of each word and smallest norm below every node, and the values they allow."""
        low, parent = np.array(self.low), np.array(self.parent)
        is_leaf = np.array([not born for born in self.children])
        leaves = np.flatnonzero(is_leaf)[np.argsort(low[is_leaf])]
        least = np.full(len(low), np.iinfo(np.int64).max)
        least[leaves] = np.minimum.reduceat(self.norm, low[leaves])
        size = int(self.terms.max()) + 1
        node = np.repeat(leaves, np.diff(np.append(self.first[low[leaves]], len(self.terms))))
        node, term, peak = _highest(node * size + self.terms, self.tf, size)
        parts = [(node, term, peak)]
        while len(node):
            above = parent[node] >= 0
            node, term, peak = _highest(parent[node[above]] * size + term[above], peak[above], size)
            parts.append((node, term, peak))
        node, term, peak = (np.concatenate(column) for column in zip(*parts, strict=True))
        node, term, peak = _highest(node * size + term, peak, size)
        for i in range(len(low) - 1, 0, -1):  # children come after their parents
            least[parent[i]] = min(least[parent[i]], least[i])
        by_term = np.argsort(term, kind="stable")
        self.peak_node, self.peak_value = node[by_term], term_value(peak, least[node])[by_term]
        self.peak_first = np.searchsorted(term[by_term], np.arange(size + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
        """Put the documents with the highest scores for some weighted words into the heap `best` of (score, -id)."""
        inside = terms < len(self.peak_first) - 1
        terms, weights = terms[inside], weights[inside]
        row, at = ragged(self.peak_first[terms + 1] - self.peak_first[terms])
        at += self.peak_first[terms][row]
        reach = np.zeros(len(self.low), np.int64)
        np.add.at(reach, self.peak_node[at], weights[row] * self.peak_value[at])
        bound = reach.tolist()
        weight = np.zeros(len(self.peak_first), np.int64)
        weight[terms] = weights
        stack = [0]
        while stack:
            node = stack.pop()
            if not bound[node] or (len(best) == top and bound[node] < best[0][0]):
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bound.__getitem__)
                continue
            low, high = self.low[node], self.high[node]
            held = slice(self.first[low], self.first[high])
            scores = np.add.reduceat(weight[self.terms[held]] * self.value[held], self.first[low:high] - self.first[low])
            good = np.flatnonzero(scores >= (best[0][0] if len(best) == top else 1))
            for score, own in zip(scores[good].tolist(), self.ids[low:high][good].tolist(), strict=True):
                if len(best) < top:
                    heappush(best, (score, -own))
                elif (score, -own) > best[0]:
                    heappushpop(best, (score, -own))


def _highest(key: np.ndarray, value: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The highest value of each key, which joins a node and a word."""
    if not len(key):
        return key, key, value
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first] // size, key[first] % size, np.maximum.reduceat(value[order], first)


def term_value(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What occurrences of a word add to a score before its weight; it grows with `tf` and shrinks with `norm`."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * norm)


def _search_items(docs: DataFrame, items: list, top: int) -> DataFrame:
    """item_id, item, doc_id and score of the best documents of every task for some items."""
    spark = docs.sparkSession
    hashes = [np.frombuffer(item["terms"], np.uint64) for item in items]
    known = np.unique(np.concatenate([np.zeros(1, np.uint64), *hashes]))
    restricted = saved(_restrict(docs, known), "restricted")
    held, total = restricted.agg(F.count(F.lit(1)), F.sum("n")).first()
    df = _document_counts(restricted, len(known))
    place = np.empty(len(df), np.int64)
    place[np.argsort(-df, kind="stable")] = np.arange(len(df))
    weight = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    at = [np.searchsorted(known, own) for own in hashes]
    sent = spark.sparkContext.broadcast((place, [(place[i], weight[i]) for i in at], [(item["item_id"], item["item"]) for item in items]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, queries, names = sent.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in _gathered(batches):
            ids = batch["doc_id"].to_numpy()
            norm = np.array([50 + 50 * n * held // total for n in batch["n"].to_pylist()], np.int64)
            cells = batch["terms"].to_pylist()
            sizes = np.array([len(cell) // 4 for cell in cells])
            terms = place[np.frombuffer(b"".join(cells), np.int32)]
            order = np.lexsort((terms, np.repeat(np.arange(len(ids)), sizes)))
            tf = np.frombuffer(b"".join(batch["tf"].to_pylist()), np.int64)
            tree = DocumentTree(ids, sizes, terms[order], tf[order], norm)
            for (terms, weights), own in zip(queries, best, strict=True):
                tree.search(terms, weights, own, top)
        rows = [(*name, -doc_id, score) for name, own in zip(names, best, strict=True) for score, doc_id in own]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["item_id", "item", "doc_id", "score"])

    named = restricted.where("doc_id IS NOT NULL AND octet_length(terms) > 0")
    return named.mapInArrow(searched, "item_id long, item long, doc_id long, score long")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in runs that fit one tree."""
    waiting, size = [], 0
    for batch in batches:
        for low, high, _, _ in row_slices(batch.column("terms"), 4 * TREE_TERMS):
            part = batch.slice(low, high - low)
            waiting.append(part)
            size += part.column("terms").nbytes
            if size >= 4 * TREE_TERMS:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    Equal scores are ranked by ascending `doc_id`. Words differ in case only beyond A-Z. A word weighs
    more the fewer documents hold it, and counts less in documents that are longer than the average.

    Items without a known word have no rows. Repeated items count once; items that share an id but not
    their text are ranked each. Rows of `docs` are documents of their own, also if they share an id;
    those without an id count in the statistics but are not returned. Other columns are ignored.
    """
    terms = saved(_item_terms(items).where("n_terms > 0"), "item-terms")
    passes = (terms.agg(F.sum("n_terms")).first()[0] or 0) // ITEM_TERMS + 1
    found = []
    for i in range(passes):
        own = terms.where(F.pmod("item", F.lit(passes)) == i).orderBy("item_id", "item").collect()
        found.append(_search_items(docs, own, top))
    # Best of some tasks first, so that no task gets the results of all.
    several = reduce(DataFrame.unionByName, found).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
    order = F.col("score").desc(), F.col("doc_id")
    for keys in (["item_id", "item", "part"], ["item_id", "item"]):
        several = several.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return several.select("item_id", "rank", "doc_id", "score")
