"""Personal data, tokens, token files, shards, and all operators on an empty table."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from drivelens.llm import bpe, jobs, personal_data, sharding, token_files

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        doubled = sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
        return 14 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_anchors_expand_to_what_the_patterns_match():
    pick = random.Random(5)
    # Made-up fragments that join to valid and broken addresses and numbers.
    parts = ["a.b", "@", "c.com", ".", "1", "255", "1.2", "+1", " ", "-", "(", "4111111111111111", "5555", "é", "%", "0"]
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(14)))
        expected = [(m.start(), m.end(), k) for k, form in FORMS.items() for m in re.finditer(form, text) if valid(k, m[0])]
        found = [s for s in personal_data.find_spans(text) if s[2] in FORMS]
        assert found == sorted(expected, key=lambda s: (s[0], personal_data.KINDS.index(s[2]))), text


def test_personal_data_is_masked_and_the_rest_left_alone(spark):
    # Invented contact data and secrets.
    text = 'Write to ann@mail.example, token = "0f3a9c77d1", see https://bob:pw1@db.example/x or 10.0.0.1. The token is lost.'
    masked = 'Write to [EMAIL], token = "[SECRET]", see [LOGIN] or [IP]. The token is lost.'
    table = spark.createDataFrame([(1, text, 5), (2, None, None), (3, "", 0)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in personal_data.mask_personal_data(table).collect()}
    assert found == {1: (masked, len(masked)), 2: (None, None), 3: ("", 0)}
    spans = {r.doc_id: [text[s.start : s.end] for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert spans[1][0] == "ann@mail.example" and spans[2] == spans[3] == []


@pytest.mark.parametrize(("text", "number"), [
    # Made-up numbers, and the usual specimens of IBANs.
    ("IBAN: DE89 3704 0044 0532 0130 00 and 12 more", "DE89 3704 0044 0532 0130 00"),
    ("Iban GB29-NWBK-6016-1331-9268-19.", "GB29-NWBK-6016-1331-9268-19"),
    ("my account (IBAN): NO93 8601 1117 947, thanks", "NO93 8601 1117 947"),
    ("IBAN: DE88 3704 0044 0532 0130 00", None),
    ("account number: 12345678.", "12345678"),
    ("Account no. 12-3456 7890 is closed", "12-3456 7890"),
    ("passport no. C01X00T47 2030", "C01X00T47"),
    ("SSN: 123 45 6789", "123 45 6789"),
    ("SSN: 000 45 6789", None),
    ("account=ann_miller_77", "ann_miller_77"),
    ("account: 123456_abcdef", "123456_abcdef"),
    ("on account of 3 visits in 2024", None),
    ("Accounting 2019 2020", None),
    ("Accounting: 2019-2020", None),
    ("The account 10 000 000 dollars", None),
    ("passport 2015 2025", None),
    ("account DE89 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 00"),
])
def test_account_numbers_are_found_whole(text, number):
    found = [text[start:end] for start, end, kind in personal_data.find_spans(text) if kind == "secret"]
    assert found == ([] if number is None else [number])


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return bpe.read_tokenizer()


def odd_texts() -> list[str]:
    pick = random.Random(6)
    parts = ["a", "B", " ", "  ", "\n", "\t", "'s", "'ll", "1", "é", ".", ",", "!!", "　", "日", " the", "½", "\r", "\x1c", "<|endoftext|>"]
    short = ["".join(pick.choice(parts) for _ in range(pick.randrange(25))) for _ in range(2000)]
    long = ["".join(pick.choice("abcdeéthing") for _ in range(pick.randrange(2000, 9000))) for _ in range(5)]
    return short + long + ["", "x" * 9000, "é" * 5000, " " * 5000 + "x", "12" * 3000, "!?" * 3000, "日本" * 3000]


def test_encoding_equals_the_library_and_decodes_to_the_text(tokenizer):
    library, own = Tokenizer.from_str(tokenizer), bpe.Encoder(tokenizer, leaf_chars=300)
    texts = odd_texts()
    for text, ids in zip(texts, own.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert own.decode(ids) == text
    broken = [ids[0] for ids in (library.encode("é", add_special_tokens=False).ids, [220])]
    assert own.decode(np.array(broken[:1], "<u4").tobytes()) == library.decode(broken[:1], skip_special_tokens=False)


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 31, 32])
def test_packed_ids_are_read_back_from_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 999, dtype=np.uint64).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-999 * bits // 8)
    for start, end in ((0, 999), (1, 998), (13, 13), (500, 777)):
        assert (token_files.unpack(packed, bits, start, end) == ids[start:end]).all()


def test_token_files_hold_the_corpus_in_order(spark, docs, rows, tokenizer, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 2000)
    path = f"{scratch_dir}/tokens"
    token_files.write_token_files(docs, path, tokenizer, end_id=50256)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    library = Tokenizer.from_str(tokenizer)
    texts = {(i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 50256])) for i, t, *_ in rows}
    assert {(r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in found} == texts
    assert [r.doc_id for r in found] == sorted((i for i, *_ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    whole = np.frombuffer(b"".join(r.token_ids for r in found), "<u4")
    assert (token_files.read_ids(spark, path, 40, 900) == whole[40:940]).all()


def test_no_shard_is_over_the_limit(spark, docs, rows):
    shards: dict[str, list[int]] = {}
    for r in sharding.assign_shards(docs, 1000).collect():
        shards.setdefault(r.shard, []).append(r.n_bytes)
    assert sum(map(len, shards.values())) == len(rows)
    assert all(sum(sizes) <= 1000 or len(sizes) == 1 for sizes in shards.values())
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)
    hot = spark.range(2000).selectExpr("IF(id % 3 = 0, id, 7) AS doc_id", "repeat('a', 50) AS text")
    sizes = [r["sum(n_bytes)"] for r in sharding.assign_shards(hot, 3000).groupBy("shard").sum("n_bytes").collect()]
    assert max(sizes) <= 3000 and sum(sizes) == 100_000


def test_every_job_takes_empty_tables(spark, docs, scratch_dir):
    for name, columns in {"documents": docs, "labels": docs.selectExpr("doc_id", "label AS quality"), "benchmark": docs.selectExpr("doc_id AS item_id", "text")}.items():
        columns.limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (
        jobs.remove_copied_passages, jobs.classify_quality, jobs.rate_quality, jobs.find_benchmark_items, jobs.find_personal_data,
        jobs.group_near_duplicates, jobs.remove_repeated_text, jobs.shard_documents, jobs.encode_and_decode, jobs.write_tokens,
        corpus_pipeline.run,
    ):
        assert job(spark, scratch_dir).count() == 0, job


def test_stages_keep_the_columns_and_the_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == (columns if i < 4 else ["doc_id", "n_tokens", "token_ids"])
        docs = corpus_pipeline.saved(docs, "stage")
    kept = [r.doc_id for r in docs.collect() if r.doc_id is not None]
    assert len(kept) == len(set(kept)) and set(kept) <= ids and len(kept) > 0.6 * len(ids)
