"""The digests and counts that the jobs derive from the operators' results."""

from __future__ import annotations

import hashlib

import numpy as np
from tokenizers import Tokenizer

from drivelens.llm import bpe, jobs, personal_data


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_personal_data_is_counted_and_listed(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    kinds = personal_data.BASE_KINDS
    for r in jobs.find_personal_data(spark, odd_dir).collect():
        spans = personal_data.find_spans(texts[r.doc_id])
        listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        base = [x for x in listed if x.split(":")[0] in kinds]
        assert r.spans == ",".join(listed) and r.base_sha256 == sha(",".join(base).encode())
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(s[2] == kind for s in spans) for kind in kinds]


def test_token_digests_are_those_of_the_library(spark, odd_dir):
    library = Tokenizer.from_str(bpe.read_tokenizer())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for r in jobs.encode_and_decode(spark, odd_dir).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode()))


def test_every_job_returns_a_row_for_each_document(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for job in (jobs.remove_copied_passages, jobs.classify_quality, jobs.rate_quality, jobs.group_near_duplicates, jobs.remove_repeated_text, jobs.shard_documents, jobs.write_tokens):
        assert len(job(spark, odd_dir).collect()) == n, job
