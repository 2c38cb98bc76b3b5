"""Align the tokens of two tokenizers over the same texts, and count which tokens go together.

Both tokenizers end a token at some of the same bytes. Those shared ends cut a text into groups, each
with one or more tokens of either side. Ends are found for whole batches of texts: token lists are
flattened, the lengths of the tokens summed up within each text, and the two sides joined on the key
(text, end). No token crosses a single space between words, so each distinct word of a block of
documents is aligned once.

To rate a link between two tokens, its count over the whole corpus is needed. A block counts its own
documents, Spark adds up the blocks' partial counts, and each block gets back those of its own pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from drivelens.llm.bpe import counts_by_end, distinct_spans, encoder, stretches
from drivelens.llm.text import ragged, row_slices
from drivelens.sources.tables import saved

PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 2 << 20

_ID_BITS = 32  # of a pair of token ids
_JOINED_WORDS = 4096


def read_piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, to be sent to the tasks; by default that in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return file.read()


class PieceEncoder:
    """A SentencePiece model that adds a space before each text and has no piece with a space behind a letter."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("only models whose pieces end before a space are supported")
        self.token_bytes = [
            bytes([int(piece[3:5], 16)]) if self.library.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.n_bytes = np.array([len(content) for content in self.token_bytes])

    def encode_words(self, words: list[bytes], free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of stretches of text that begin with a space, end to end, and how many each has.

        A stretch that its ids don't spell byte by byte has none. Free stretches are encoded many at a time.
        """
        found, counts = [], []
        for low in range(0, len(words), _JOINED_WORDS):
            part = words[low : low + _JOINED_WORDS]
            if free[low : low + _JOINED_WORDS].all() and (ids := self._spelled(b"".join(part))) is not None:
                found.append(ids)
                counts.append(counts_by_end(self.n_bytes[ids], part))
                continue
            # Some stretch stands alone, or is spelled otherwise.
            for word, together in self._runs(part, free[low : low + _JOINED_WORDS]):
                ids = self._spelled(b"".join(word)) if together else None
                if ids is not None:
                    found.append(ids)
                    counts.append(counts_by_end(self.n_bytes[ids], word))
                    continue
                own = [self._spelled(one) for one in word]
                found += [ids for ids in own if ids is not None]
                counts.append(np.array([0 if ids is None else len(ids) for ids in own]))
        return np.concatenate([np.zeros(0, np.int64), *found]), np.concatenate([np.zeros(0, np.int64), *counts])

    @staticmethod
    def _runs(words: list[bytes], free: np.ndarray) -> Iterator[tuple[list[bytes], bool]]:
        """Short runs of stretches that are all free, or all not."""
        edges = sorted({*range(0, len(words), 64), *(np.flatnonzero(np.diff(free)) + 1).tolist(), len(words)})
        for low, high in pairwise(edges):
            yield words[low:high], bool(free[low])

    def _spelled(self, text: bytes) -> np.ndarray | None:
        ids = self.library.encode(text[1:].decode())
        return np.array(ids, np.int64) if b"".join(map(self.token_bytes.__getitem__, ids)) == text else None


@cache
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this process for a model."""
    return PieceEncoder(model)


def _token_lists(ids: np.ndarray, counts: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(np.append(0, np.cumsum(counts)), pa.array(ids.astype(np.int64)))


def token_ends(tokens: pa.LargeListArray, n_bytes: pa.Array) -> pa.Table:
    """Where every token of some texts ends: text, end (in bytes), and the token's place among all.

    `n_bytes` has the length of each token id.
    """
    text = pc.list_parent_indices(tokens)
    ids = pc.list_flatten(tokens)
    total = pc.cumulative_sum(n_bytes.take(ids))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(tokens.offsets.slice(0, len(tokens)))
    end = pc.subtract(total, before.take(text))
    return pa.table({"text": text, "end": end, "place": pa.array(np.arange(len(ids)))})


def shared_ends(a: pa.LargeListArray, b: pa.LargeListArray, a_bytes: pa.Array, b_bytes: pa.Array) -> tuple[np.ndarray, ...]:
    """Where texts end a token of both sides: the text, and the places of the two tokens, in order."""
    ends = token_ends(a, a_bytes).join(token_ends(b, b_bytes), ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    ends = ends.sort_by("place")
    return ends["text"].to_numpy(), ends["place"].to_numpy(), ends["place_b"].to_numpy()


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct ids with their number: group, id, number."""
    key, n = np.unique(group << _ID_BITS | ids, return_counts=True)
    return key >> _ID_BITS, key & ((1 << _ID_BITS) - 1), n


def linked_pairs(text: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> pa.Table:
    """The pairs of ids that groups link: text, pair (both ids in one number), n (links of that pair).

    Groups come in order with the number of tokens of either side.
    """
    groups = np.arange(len(text))
    a_group, a_id, a_n = _counted(np.repeat(groups, a_sizes), a_ids)
    b_group, b_id, b_n = _counted(np.repeat(groups, b_sizes), b_ids)
    first, last = np.searchsorted(b_group, a_group), np.searchsorted(b_group, a_group, "right")
    i, at = ragged(last - first)
    j = first[i] + at
    links = pa.table({"text": text[a_group[i]], "pair": a_id[i] << _ID_BITS | b_id[j], "n": a_n[i] * b_n[j]})
    return links.group_by(["text", "pair"], use_threads=False).aggregate([("n", "sum")]).sort_by([("text", "ascending")])


def _listed(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> list[str]:
    """Each group as text: the ids of either side joined by commas, with a bar between the sides."""
    a, b = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
    a_edges, b_edges = np.append(0, np.cumsum(a_sizes)).tolist(), np.append(0, np.cumsum(b_sizes)).tolist()
    return [f"{','.join(a[i:j])}|{','.join(b[k:m])}" for (i, j), (k, m) in zip(pairwise(a_edges), pairwise(b_edges), strict=True)]


def _align_block(texts: pa.Array, tokenizer: str, model: bytes) -> tuple[dict[str, pa.Array], dict[str, np.ndarray]]:
    """The documents' columns and the block's own table of pairs, for `align_documents`."""
    left, right = encoder(tokenizer, plain=True), piece_encoder(model)
    padded = pa.array([b" " + t if t else b"" for t in texts.to_pylist()], pa.large_binary())
    _, _, data, offsets = next(row_slices(padded, 1 << 62))
    start, end, free = stretches(data, offsets)
    index, word = distinct_spans(data, start, end)
    raw = data.tobytes()
    words = [raw[i:j] for i, j in zip(start[index].tolist(), end[index].tolist(), strict=True)]
    b_ids, b_counts = right.encode_words(words, free[index])
    spelled = b_counts > 0

    # Documents that the second side spells otherwise have no tokens.
    edges = np.searchsorted(start, offsets)
    wrong = np.append(0, np.cumsum(~spelled[word]))
    whole = wrong[edges[1:]] == wrong[edges[:-1]]
    doc = np.repeat(np.arange(len(texts)), np.diff(edges))
    word, doc = word[whole[doc]], doc[whole[doc]]

    a_ids, a_counts = left.encode_words(words, free[index])
    a_ids, a_counts = a_ids[np.repeat(spelled, a_counts)].astype(np.int64), np.where(spelled, a_counts, 0)
    a, b = _token_lists(a_ids, a_counts), _token_lists(b_ids, b_counts)
    text, a_place, b_place = shared_ends(a, b, pa.array(left.n_bytes), pa.array(right.n_bytes))
    a_sizes, b_sizes = np.diff(a_place, prepend=-1), np.diff(b_place, prepend=-1)
    links = linked_pairs(text, a_ids, b_ids, a_sizes, b_sizes)
    pair, link_pair = np.unique(links["pair"].to_numpy(), return_inverse=True)

    # The links of each document: those of its words.
    link_first = np.searchsorted(links["text"].to_numpy(), np.arange(len(words) + 1))
    i, at = ragged(np.diff(link_first)[word])
    at += link_first[word][i]
    held = pa.table({"doc": doc[i], "pair": link_pair[at], "n": links["n_sum"].to_numpy()[at]})
    held = held.group_by(["doc", "pair"], use_threads=False).aggregate([("n", "sum")]).sort_by([("doc", "ascending"), ("pair", "ascending")])
    own, n = held["pair"].to_numpy(), held["n_sum"].to_numpy()
    own_edges = np.searchsorted(held["doc"].to_numpy(), np.arange(len(texts) + 1))

    edges = np.searchsorted(doc, np.arange(len(texts) + 1))
    columns = {"n_links": _sums(n, own_edges)}
    for name, counts in (("n_a", a_counts), ("n_b", b_counts), ("n_groups", np.bincount(text, minlength=len(words)))):
        columns[name] = _sums(counts[word], edges)
    groups = _listed(a_ids, b_ids, a_sizes, b_sizes)
    spoken = [";".join(groups[i:j]) for i, j in pairwise(np.searchsorted(text, np.arange(len(words) + 1)).tolist())]
    lists = (";".join(map(spoken.__getitem__, word[i:j].tolist())) for i, j in pairwise(edges.tolist()))
    columns["groups_sha256"] = pa.array([hashlib.sha256(own.encode()).hexdigest() if own else "" for own in lists], pa.string())
    for name, values in (("links", own), ("times", n)):
        columns[name] = pa.ListArray.from_arrays(pa.array(own_edges, pa.int32()), pa.array(values, pa.int32()))
    return columns, {"pair": pair, "n_docs": np.bincount(own, minlength=len(pair))}


def _sums(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The sums of successive runs of values."""
    total = np.append(0, np.cumsum(values))
    return pa.array(total[edges[1:]] - total[edges[:-1]], pa.int64())


def align_documents(docs: DataFrame, tokenizer: str, model: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The aligned documents and their blocks, written once to the shared folder.

    `tokenizer` and `model` are the contents of the two tokenizer files. A document's row has `doc_id`,
    `block`, its numbers of tokens (`n_a`, `n_b`), groups and links, the digest of its groups, and its
    distinct links: their places in the block's list of pairs, and how many `times` each occurs. A block's
    own row has, instead, that list, and in how many documents each pair occurs.

    Null and empty texts have no tokens, and neither have texts that the second side can't spell byte by
    byte. Repeated rows and rows that share an id are documents of their own; other columns are ignored.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    schema = (
        f"doc_id {doc_type}, block long, {', '.join(f'{name} long' for name in counts)}, groups_sha256 string, "
        "links array<int>, times array<int>, pair array<long>, n_docs array<long>"
    )

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            doc_ids = batch.column("doc_id")
            kinds = {"doc_id": doc_ids.type, "block": pa.int64()} | dict.fromkeys(counts, pa.int64())
            kinds |= {"groups_sha256": pa.string(), "links": pa.list_(pa.int32()), "times": pa.list_(pa.int32()), "pair": pa.list_(pa.int64()), "n_docs": pa.list_(pa.int64())}
            for low, high, _, _ in row_slices(batch.column("text"), block_bytes):
                n = high - low
                columns, tables = _align_block(batch.column("text").slice(low, n), tokenizer, model)
                columns |= {"doc_id": doc_ids.slice(low, n), "block": pa.array(np.full(n, block))}
                own = {"block": pa.array([block])} | {name: pa.array([values], kinds[name]) for name, values in tables.items()}
                for size, filled in ((n, columns), (1, own)):
                    yield pa.RecordBatch.from_pydict({name: filled.get(name, pa.nulls(size, kind)) for name, kind in kinds.items()})
                block += 1

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return saved(texts.mapInArrow(aligned, schema), "aligned")


def _block_pairs(aligned: DataFrame) -> DataFrame:
    """Each block's pairs, by their place in the block: block, place, pair, n_docs."""
    pairs = F.posexplode(F.arrays_zip("pair", "n_docs")).alias("place", "own")
    return aligned.where("pair IS NOT NULL").select("block", pairs).select("block", "place", "own.pair", "own.n_docs")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many documents link two token ids: a_id, b_id, n_docs, is_best.

    `is_best` marks the pairs with the highest count of their `a_id`, ties included: what a token of the
    first tokenizer most often becomes in the second.
    """
    counts = _block_pairs(aligned).groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    counts = counts.select(F.shiftright("pair", _ID_BITS).alias("a_id"), F.col("pair").bitwiseAND((1 << _ID_BITS) - 1).alias("b_id"), "n_docs")
    best = counts.groupBy("a_id").agg(F.max("n_docs").alias("best"))
    return counts.join(best, "a_id").select("a_id", "b_id", "n_docs", (F.col("n_docs") == F.col("best")).alias("is_best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Each document's tokens, groups and links, with `n_best` and `count_sum` over its links.

    `n_best` counts the links whose pair is the most frequent one of its first id, `count_sum` adds up
    the pairs' counts.
    """
    pair = F.shiftleft("a_id", _ID_BITS).bitwiseOR(F.col("b_id")).alias("pair")
    counts = count_pairs(aligned).select(pair, F.col("n_docs").alias("count"), "is_best")
    known = _block_pairs(aligned).select("block", "place", "pair").join(counts, "pair").select(F.col("block").alias("in_block"), "place", "count", "is_best")
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    docs = aligned.where("pair IS NULL").select(*kept, "block", "links", "times")

    def rated(docs: pa.Table, known: pa.Table) -> pa.Table:
        out, links = docs.select(kept), docs["links"].combine_chunks()
        place, at, n = known["place"].to_numpy(), links.flatten().to_numpy(), docs["times"].combine_chunks().flatten().to_numpy()
        edges = np.append(0, np.cumsum(pc.list_value_length(links).to_numpy(zero_copy_only=False)))
        for name, values in (("n_best", known["is_best"]), ("count_sum", known["count"])):
            value = np.zeros(len(known), np.int64)
            value[place] = values.cast(pa.int64()).to_numpy()
            out = out.append_column(name, _sums(n * value[at], edges))
        return out

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(kept).schema) + ", n_best long, count_sum long"
    return docs.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(rated, schema)
