"""Quality rules: does a document look like ordinary text of its language?

Each document is reduced to two histograms, one of character classes and one of common function
words. Both are compared with the average of the other documents of the same language by Jensen-Shannon
distance; tables, shouting, symbol noise and word lists lie far from it. Where a language has few others,
characters are compared with the whole corpus too, so that noise cannot set its own standard. Documents with too few words for the
second histogram are judged by the first alone, and those too short for either are only held to the
base rules (too few words, too much repetition).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelens.llm.text import (
    SPACES,
    ascii_lower,
    find_words,
    mix,
    phrase_hashes,
    phrase_starts,
    row_slices,
    span_hashes,
    text_bytes,
)
from drivelens.sources.tables import saved

# Frequent function words of the languages that web corpora hold most of.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was with as be by at this are or from an",
    "de": "der die das und in zu den von mit sich des auf ist im dem nicht ein eine als",
    "fr": "de la le et les des en un une du est que pour qui dans par sur au avec pas",
    "es": "de la que el en y los del se las por un con una para su al es no lo",
    "it": "di e il che la in a per un del non sono una con si da le dei nel",
    "pt": "de a o que e do da em um para com uma os no se na por mais as dos",
    "nl": "de van het een en in is dat op te zijn met voor niet aan er om ook",
}

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# How many average documents of the corpus are added to a language's own, and from how many others on its
# words can be compared.
CORPUS_DOCS = 20
MIN_OTHERS = 20

_SYMBOLS = b"#*$%&|<>"
_WORDS = sorted({w for line in COMMON_WORDS.values() for w in line.split()})


@dataclass(frozen=True)
class Limits:
    """The largest accepted distances, and the lengths from which on they are judged.

    `distance` is for the mean of both distances, from `min_words` words on. Texts with fewer words,
    but at least `min_chars` characters, are held to `class_distance` by their character classes.
    """

    distance: float = 0.235
    class_distance: float = 0.32
    min_chars: int = 200
    min_words: int = 60


def _class_table() -> np.ndarray:
    """One row per byte value, one column per character class.

    Classes: small letters, capitals, digits, spaces, sentence punctuation, other ASCII characters.
    A character beyond ASCII counts as a small letter, at its first byte.
    """
    classes = np.full(256, 5)
    classes[np.arange(97, 123)] = 0
    classes[np.arange(65, 91)] = 1
    classes[np.arange(48, 58)] = 2
    classes[list(SPACES)] = 3
    classes[list(b".,;:?!'\"()-")] = 4
    classes[192:] = 0
    table = np.eye(6)[classes]
    table[128:192] = 0
    return table


_CLASSES = _class_table()


def _byte_set(values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values)).astype(np.int64)


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which entries have an equal entry in the same document."""
    keys = mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _repeated_words(words, hashes: np.ndarray, n_docs: int) -> np.ndarray:
    """Words per document inside an 8-word window that occurs again in the same document."""
    phrases = phrase_hashes(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(phrase_starts(words.first, REPEAT_WINDOW, len(phrases)))
    starts = starts[_repeats(words.doc[starts], phrases[starts])]
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + REPEAT_WINDOW, -1)
    return np.bincount(words.doc[np.cumsum(depth)[:-1] > 0], minlength=n_docs)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_start: np.ndarray) -> np.ndarray:
    """Lines per document that hold a word and equal an earlier line of it."""
    n_docs = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    filled = np.flatnonzero(np.diff(offsets))  # an empty text has no line to compare
    start = np.concatenate([breaks + 1, offsets[:-1][filled]])
    doc = np.concatenate([np.searchsorted(offsets, breaks, "right") - 1, filled])
    order = np.lexsort((start, doc))
    start, doc = start[order], doc[order]
    end = np.append(start[1:] - 1, len(data))
    last = np.append(doc[1:] != doc[:-1], True)[: len(doc)]
    end = np.where(last, offsets[doc + 1], end[: len(doc)])
    full = np.searchsorted(word_start, end) > np.searchsorted(word_start, start)
    start, end, doc = start[full], end[full], doc[full]
    hashes = span_hashes(data, start, end)
    keys = mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(doc, minlength=n_docs) - np.bincount(doc[first], minlength=n_docs)


def _common_word_hashes() -> tuple[np.ndarray, np.ndarray]:
    texts, offsets = text_bytes(pa.array(_WORDS))
    hashes = span_hashes(texts, offsets[:-1], offsets[1:])
    order = np.argsort(hashes)
    return hashes[order], order


def _histograms(data: np.ndarray, offsets: np.ndarray, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per document: byte counts, character-class counts, common-word counts (last: other words)."""
    n_docs = len(offsets) - 1
    by_byte = np.zeros((n_docs, 256), np.int64)
    for i in range(n_docs):
        by_byte[i] = np.bincount(data[offsets[i] : offsets[i + 1]], minlength=256)
    hashes = span_hashes(ascii_lower(data), words.start, words.end)
    known, slot = _common_word_hashes()
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    column = np.where(known[at] == hashes, slot[at], len(known))
    width = len(known) + 1
    counts = np.bincount(words.doc * width + column, minlength=n_docs * width).reshape(n_docs, width)
    return by_byte, by_byte @ _CLASSES, counts


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _long_enough(classes: np.ndarray, common: np.ndarray, limits: Limits) -> np.ndarray:
    """Which documents have enough characters, and which enough words, for a histogram to mean something.

    `min_words` words are always enough characters too.
    """
    words = common.sum(axis=1) >= limits.min_words
    return np.stack([words | (classes.sum(axis=1) >= limits.min_chars), words])


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Row-wise Jensen-Shannon distance, from 0 (equal) to 1 (nothing in common)."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1) for x in (p, q)]
    return np.sqrt(np.clip((parts[0] + parts[1]) / 2, 0, 1))


def language_references(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The summed histograms of each language, each over all documents long enough for it.

    One row for each value of `lang`, "" for a null one. The array `reference` has the language's character
    classes, their documents, its common words, their documents, and the classes and documents of the corpus.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array([x or "" for x in batch.column("lang").to_pylist()], object)
            for low, high, data, offsets in row_slices(batch.column("text")):
                words = find_words(data, offsets)
                _, classes, common = _histograms(data, offsets, words)
                enough = _long_enough(classes, common, limits)
                ones = np.ones((high - low, 1))
                shares = np.hstack([np.hstack([_shares(x), ones]) * long[:, None] for x, long in zip((classes, common), enough, strict=True)])
                for lang in set(langs[low:high][enough[0]]):
                    total = shares[langs[low:high] == lang].sum(axis=0)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(total), "slot": np.arange(len(total)), "total": total})

    parts = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("binary").alias("text"))
    summed = parts.mapInArrow(sums, "lang string, slot long, total double").groupBy("lang", "slot").agg(F.sum("total").alias("total"))
    slots = F.sort_array(F.collect_list(F.struct("slot", "total")))
    vector = summed.groupBy("lang").agg(F.transform(slots, lambda x: x["total"]).alias("sums"))
    vector = saved(vector, "histograms")
    in_corpus = vector.select(F.posexplode(F.slice("sums", 1, _CLASSES.shape[1] + 1)).alias("slot", "total")).groupBy("slot").agg(F.sum("total").alias("total"))
    slots = F.sort_array(F.collect_list(F.struct("slot", "total")))
    corpus = in_corpus.agg(F.transform(slots, lambda x: x["total"])).scalar()
    return saved(vector.select("lang", F.concat("sums", corpus).alias("reference")), "references")


def _expected(reference: np.ndarray, classes: np.ndarray, common: np.ndarray, enough: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each document is compared with, from the other documents: character classes and common words.

    `classes` and `common` are the documents' own shares, taken out of the sums where they are part of them.
    Rows without enough others are not a number.
    """
    n, width = classes.shape[1], common.shape[1]
    own, own_docs, words, word_docs, corpus, docs = np.split(reference, np.cumsum([n, 1, width, 1, n]), axis=1)
    counted, worded = (x[:, None].astype(float) for x in enough)
    with np.errstate(divide="ignore", invalid="ignore"):
        average = (corpus - classes * counted) / (docs - counted)
        average[(docs - counted < 0.5)[:, 0]] = np.nan
        by_class = (own - classes * counted + CORPUS_DOCS * average) / (own_docs - counted + CORPUS_DOCS)
        by_word = (words - common * worded) / (word_docs - worded)
    by_word[(word_docs - worded < MIN_OTHERS)[:, 0]] = np.nan
    return np.maximum(by_class, 0), np.maximum(by_word, 0)


RATING = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


def quality_rating(text: Column, reference: Column, limits: Limits = Limits()) -> Column:
    """A struct of base counts, distances from the language's `reference`, and the verdict `kept`.

    A null text counts as empty and fails the base rules. A distance is null where the document is
    too short to be judged, or where there are too few others to compare it with.
    """
    width = 2 * _CLASSES.shape[1] + len(_WORDS) + 4

    def rate(texts: pa.Array, references: pa.Array) -> pa.Array:
        expected = np.full((len(texts), width), np.nan)
        expected[references.is_valid().to_numpy(zero_copy_only=False)] = references.flatten().to_numpy().reshape(-1, width)
        parts = []
        for low, high, data, offsets in row_slices(texts):
            words, n = find_words(data, offsets), high - low
            by_byte, classes, common = _histograms(data, offsets, words)
            hashes = span_hashes(data, words.start, words.end)
            n_words = np.diff(words.first)
            repeated = _repeated_words(words, hashes, n)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
            enough = _long_enough(classes, common, limits)
            shares = _shares(classes), _shares(common)
            others = _expected(expected[low:high], *shares, enough)
            apart = np.stack([js_distance(x, y) for x, y in zip(shares, others, strict=True)])
            apart[~enough | np.stack([np.isnan(x[:, 0]) for x in others])] = np.nan
            far = np.where(np.isnan(apart[1]), apart[0] > limits.class_distance, apart.mean(axis=0) > limits.distance)
            parts.append([
                n_words,
                by_byte[:, :128].sum(axis=1) + by_byte[:, 192:].sum(axis=1) - by_byte @ _byte_set(SPACES),
                by_byte @ _byte_set(_SYMBOLS),
                _repeated_lines(data, offsets, words.start),
                repeated,
                failed,
                ~failed & ~far,
                *apart,
            ])
        names_out = [field.split()[0] for field in RATING.split(", ")]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
        columns = [
            pa.array(np.concatenate([p[i] for p in parts]) if parts else [], kind, from_pandas=True)
            for i, kind in enumerate(kinds)
        ]
        return pa.StructArray.from_arrays(columns, names_out)

    return F.arrow_udf(rate, f"struct<{RATING.replace(' ', ':').replace(',:', ',')}>")(text.cast("binary"), reference)


def _with_references(docs: DataFrame, limits: Limits) -> tuple[DataFrame, DataFrame]:
    """`docs` joined to the references of their languages, and the references."""
    references = language_references(docs, limits)
    lang = F.coalesce(docs["lang"].cast("string"), F.lit(""))
    return docs.join(references, lang == references["lang"], "left"), references


def rate_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """`doc_id` and the rating of every document; other columns of `docs` are not looked at."""
    docs = docs.select("doc_id", "text", "lang")
    both, references = _with_references(docs, limits)
    rating = quality_rating(docs["text"], references["reference"], limits)
    return both.select("doc_id", rating.alias("rating")).select("doc_id", "rating.*")


def keep_good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of `docs`, with all their columns, that the rules keep."""
    both, references = _with_references(docs, limits)
    rating = quality_rating(docs["text"], references["reference"], limits)
    return both.where(rating["kept"]).drop(references["lang"], references["reference"])
