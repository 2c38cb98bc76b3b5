"""Ready jobs over a folder of corpus tables, each with the library's default parameters.

The folder holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`benchmark` (item_id, text) as Parquet. Texts are long, so jobs that return a changed text or token
ids give a digest of it; the operators they call return the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelens.llm import (
    alignment,
    bpe,
    decontamination,
    lexical_search,
    lsh_forest,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_files,
)
from drivelens.session import fresh_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def remove_copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as copied from earlier documents, and what is kept."""
    found = substring_dedup.find_duplicate_passages(_documents(spark, data_dir))
    kept = F.sha2("kept_text", 256).alias("kept_sha256")
    return found.select("doc_id", "n_words", "n_removed", kept, "n_factors")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the learned quality score; a third of the documents is held out of training."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(docs, labels.where(~held_out))
    scored = quality_classifier.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether the quality rules keep it."""
    return quality_rules.rate_quality(_documents(spark, data_dir))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document contains, with the shingles they share."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_contained_items(_documents(spark, data_dir), items)


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data of each common kind it holds, and all spans."""
    found = personal_data.find_personal_data(_documents(spark, data_dir))
    counts = [_count(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    digest = F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.group_near_duplicates(_documents(spark, data_dir))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", digits, "component_id")


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeated anywhere in the corpus, and what is kept."""
    found = suffix_dedup.remove_repeats(_documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size and the shard that it is dealt to."""
    return sharding.assign_shards(_documents(spark, data_dir))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its token ids and of the text they decode to."""
    tokenizer = bpe.read_tokenizer(tokenizer_file)
    encoded = bpe.encode_documents(_documents(spark, data_dir), tokenizer, decoded=True)
    text = F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), text)


def write_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back, and return where each document stands in them."""
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(_documents(spark, data_dir), path, bpe.read_tokenizer(tokenizer_file))
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Per document: how the tokens of two tokenizers group, and how usual the links between them are."""
    models = bpe.read_tokenizer(tokenizer_file), alignment.read_piece_model(piece_file)
    return alignment.rate_links(alignment.align_documents(_documents(spark, data_dir), *models))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, the 50 documents that match its words best."""
    return lexical_search.rank_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its word pairs, the smallest id among the documents that share most of them, and whether to keep it."""
    return lsh_forest.group_similar_documents(_documents(spark, data_dir))
