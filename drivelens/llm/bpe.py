"""Encode and decode texts with a byte-level BPE tokenizer, exactly as its library does, but faster.

A text is cut at single spaces between words, where no token can cross, and each distinct word of a
slice of texts is encoded once, all of them in one go. Text that offers no such place, like a long run of letters, is cut into short parts
that are encoded in parallel and joined again in pairs: a window around each join is re-encoded, and
grows until its outer tokens are those of the parts, on both sides. Two tokens that may stand side by
side in one encoding may do so in every encoding, so the result is the encoding of the whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drivelens.llm.text import equal_spans, row_slices, span_hashes

TOKENIZER_FILE = "byte_bpe_50k.json"
LEAF_CHARS = 2048

# How the tokenizer cuts a text before it merges bytes.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECES = regex.compile(_PATTERN)

# Bytes that each of an encoder's two word lists may take, and those of an entry beside its content.
_CACHE_BYTES = 32 << 20
_ENTRY_BYTES = 200
_OUTPUT_BYTES = 4 << 20

# ASCII bytes that are white space to some Unicode definition, and the first two bytes of all other
# white space (some punctuation shares them, which only makes for longer stretches).
_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_WIDE_SPACE = ((0xC2, 0x85), (0xC2, 0xA0), (0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to the tasks; it must be a plain byte-level BPE."""
    with open(path or tokenizer_path(), encoding="utf-8") as file:
        content = file.read()
    parts = json.loads(content)
    cut = parts["pre_tokenizer"] or {}
    if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or parts["normalizer"]:
        raise ValueError("only byte-level BPE tokenizers without a normalizer or a prefix space are supported")
    return content


def _byte_letters() -> str:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (chr(256 + i) for i in range(256))
    return "".join(chr(b) if b in plain else next(others) for b in range(256))


class Encoder:
    """A tokenizer with the words it has met; token ids are little-endian unsigned 32-bit integers.

    With `plain`, the names of special tokens are ordinary text wherever they occur.
    """

    def __init__(self, content: str, leaf_chars: int = LEAF_CHARS, plain: bool = False):
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.leaf_chars = leaf_chars
        self.letters = _byte_letters()
        self.library.encode_special_tokens = plain
        self.special = [] if plain else [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        self.words = Known(lambda word: self.encode_word(word.decode()))
        self.pieces = Known(lambda piece: np.array(self._merge(piece.encode()), "<u4").tobytes())
        byte = {letter: b for b, letter in enumerate(self.letters)}
        names = {i: name for name, i in self.library.get_vocab().items()}
        added = {i: t.content.encode() for i, t in self.library.get_added_tokens_decoder().items()}
        self.size = max(names) + 1
        self.token_bytes = [added[i] if i in added else bytes(byte[c] for c in names.get(i, "")) for i in range(self.size)]
        self.n_bytes = np.array([len(content) for content in self.token_bytes])
        # Merges are made in the order of the ids they give, so the ids serve as ranks.
        ranks = {content: i for i, content in enumerate(self.token_bytes) if content and i not in added}
        self.merged = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The token ids of each text; a null text has none.

        Every distinct stretch between two words' spaces is encoded once for a slice of texts.
        """
        for _, _, data, offsets in row_slices(texts):
            start, end, free = stretches(data, offsets)
            index, inverse = distinct_spans(data, start, end)
            raw = data.tobytes()
            known, lengths = self.encode_words([raw[a:b] for a, b in zip(start[index].tolist(), end[index].tolist(), strict=True)], free[index])
            n = lengths[inverse]
            done = np.append(0, np.cumsum(n))
            shift = (np.cumsum(lengths) - lengths)[inverse] - done[:-1]
            ids = known[np.arange(done[-1]) + np.repeat(shift, n)]
            edges = done[np.searchsorted(start, offsets)]
            found = [ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            if any(mark in raw for mark in self.special):
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    if any(mark in raw[a:b] for mark in self.special):
                        whole = self.library.encode(raw[a:b].decode(), add_special_tokens=False)
                        found[i] = np.array(whole.ids, "<u4").tobytes()
            yield from found

    def encode_words(self, words: list[bytes], free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of some stretches of text, end to end, and how many each has.

        Those marked as `free` are encoded as one text, which is then cut again where they meet.
        """
        together = [word for word, own in zip(words, free.tolist(), strict=True) if own]
        ids = np.array(self.merged.encode_ordinary(b"".join(together).decode()), "<u4")
        lengths = counts_by_end(self.n_bytes[ids], together)
        if free.all():
            return ids, lengths
        apart = [np.frombuffer(self.words[words[i]], "<u4") for i in np.flatnonzero(~free).tolist()]
        n = np.zeros(len(words), np.int64)
        n[free], n[~free] = lengths, [len(own) for own in apart]
        out = np.empty(n.sum(), "<u4")
        is_free = np.repeat(free, n)
        out[is_free], out[~is_free] = ids, np.concatenate(apart)
        return out, n

    def encode_word(self, word: str) -> bytes:
        """The token ids of a stretch of text that no token crosses at either end."""
        out = []
        for piece in [word] if word.lstrip(" ").isalpha() and word[:2] != "  " else _PIECES.findall(word):
            if len(piece) > self.leaf_chars:
                out.append(np.array(self.encode_unsplit(piece), "<u4").tobytes())
            else:
                out.append(self.pieces[piece])
        return b"".join(out)

    def _merge(self, content: bytes) -> list[int]:
        letters = content.decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(letters)]

    def encode_unsplit(self, piece: str) -> list[int]:
        """The token ids of one long piece, from parts that are encoded in parallel and joined as a tree."""
        leaves = [piece[i : i + self.leaf_chars] for i in range(0, len(piece), self.leaf_chars)]
        parts = [e.ids for e in self.library.encode_batch_fast(leaves, add_special_tokens=False)]
        while len(parts) > 1:
            pairs = zip(parts[::2], parts[1::2], strict=False)
            parts = [self._join(a, b) for a, b in pairs] + parts[len(parts) - len(parts) % 2 :]
        return parts[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        size = 4
        while True:
            a, b = left[-size:], right[:size]
            window = self._merge(b"".join(self.token_bytes[i] for i in chain(a, b)))
            if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
                return left[: -len(a)] + window + right[len(b) :]
            size *= 2

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class Known(dict):
    """Results of a function for short texts, worked out when first asked for; forgotten when they take too much memory."""

    def __init__(self, result: Callable[[Any], bytes]):
        super().__init__()
        self.result = result
        self.taken = 0

    def __missing__(self, word: Any) -> bytes:
        found = self.result(word)
        if len(word) <= 64:
            self.taken += len(word) + len(found) + _ENTRY_BYTES
            if self.taken > _CACHE_BYTES:
                self.clear()
                self.taken = 0
            self[word] = found
        return found


def distinct_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One span of each content, and for every span the place of its content among those."""
    _, index, inverse = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
    apart = np.flatnonzero(~equal_spans(data, start, end, index[inverse]))  # other content, yet the same hash
    inverse[apart] = len(index) + np.arange(len(apart))
    return np.append(index, apart), inverse


def counts_by_end(n_bytes: np.ndarray, words: list[bytes]) -> np.ndarray:
    """How many of the tokens of joined words, given by their lengths, belong to each word."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    return np.diff(np.searchsorted(np.cumsum(n_bytes), ends, "right"), prepend=0)


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of the parts of texts that no token crosses, and which of them are free.

    Texts are cut at each single space between two characters that are no white space. A part that
    begins with such a space, and does not end with white space, is free: it has the same tokens wherever
    it stands between others of its kind.
    """
    blank = np.append(_SPACE[data], True)
    for first, second in _WIDE_SPACE:
        at = np.flatnonzero((data[:-1] == first) & (data[1:] == second))
        for i in range(2 if first == 0xC2 else 3):
            blank[at + i] = True
    cut = data == 32
    cut[1:] &= ~blank[: len(data) - 1]
    cut &= ~blank[1:]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data))[: len(start)]
    return start, end, (data[start] == 32) & ~blank[start + 1] & ~blank[end - 1] & (end - start <= LEAF_CHARS)


@cache
def encoder(content: str, plain: bool = False) -> Encoder:
    """The encoder of this process for a tokenizer."""
    return Encoder(content, plain=plain)


def encode_documents(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """`doc_id`, `n_tokens` and `token_ids` of every row; other columns are ignored.

    With `decoded`, also `decoded_text`, the text that the ids stand for. Null and empty texts have no
    tokens and decode to an empty text. Repeated rows and rows that share an id are encoded each.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            at, ids, size = 0, [], 0
            for tokens in chain(own.encode(batch.column("text")), [None]):
                if tokens is None or size > _OUTPUT_BYTES:
                    columns = [batch.column("doc_id").slice(at, len(ids)), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                    if decoded:
                        columns.append(pa.array(map(own.decode, ids), pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, names)
                    at, ids, size = at + len(ids), [], 0
                if tokens is not None:
                    ids.append(tokens)
                    size += len(tokens)

    names = ["doc_id", "n_tokens", "token_ids", "decoded_text"][: 3 + decoded]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, token_ids binary{', decoded_text string' * decoded}"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(encoded, schema)
