"""Quality rules, the learned classifier and benchmark decontamination."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from drivelens.llm import quality_classifier as classifier
from drivelens.llm import quality_rules as rules
from drivelens.llm.decontamination import drop_contaminated, find_contained_items

PROSE = "the cat and a dog went to the market of an old town that was on fire in spring as it is with us".split()


def test_base_counts_match_a_plain_reading(docs, rows):
    expected = Counter()
    for doc_id, text, *_ in rows:
        text = text or ""
        parts = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(parts[i : i + 8]) for i in range(len(parts) - 7)]
        seen, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(parts) < 20 or 100 * len(repeated) > 30 * len(parts)
        expected[doc_id, len(parts), sum(map(len, parts)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    found = rules.rate_quality(docs).collect()
    assert Counter(tuple(r)[:7] for r in found) == expected
    assert not any(r.kept and r.base_failed for r in found)


def test_text_unlike_its_language_is_dropped(spark):
    pick = random.Random(2)
    prose = [" ".join(pick.choices(PROSE, k=120)) + "." for _ in range(40)]
    noise = ["".join(f"{w.upper()}*** " for w in pick.choices(PROSE, k=120)), " | ".join(f"x{i}" for i in range(200))]
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + noise)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in rules.keep_good_documents(table).collect()) == list(range(40))


def test_symbol_noise_of_few_words_is_dropped(spark):
    pick = random.Random(8)
    prose = [" ".join(pick.choices(PROSE, k=k)) + "." for k in [120] * 40 + [55] * 5]
    noise = [" ".join(f"{w}{i}***%%%" for i, w in enumerate(pick.choices(PROSE, k=k))) for k in (30, 59)]
    noise.append(" ".join("".join(pick.choices("ABCDEFGH0123456789+/=", k=500)) for _ in range(25)))
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + noise)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in rules.keep_good_documents(table).collect()) == list(range(45))


def test_every_language_is_compared_with_itself(spark):
    pick = random.Random(9)
    english = [(" ".join(pick.choices(PROSE, k=120)) + ".", "en") for _ in range(900)]
    invented = ["".join(pick.choices("abdegiklmnoprstuvz", k=6)) for _ in range(400)]
    others = [(" ".join(pick.choices(invented, k=120)) + ".", f"x{i:03}") for i in range(300)]
    table = spark.createDataFrame([(i, *row, "r") for i, row in enumerate(english + others)], "doc_id long, text string, lang string, reference string")
    kept = rules.keep_good_documents(table)
    assert kept.columns == table.columns and kept.count() == 1200


def test_noise_does_not_set_its_own_standard(spark):
    pick = random.Random(10)
    english = [(" ".join(pick.choices(PROSE, k=120)) + ".", "en") for _ in range(200)]
    noise = [(" ".join(f"{w.upper()}{i}***%%%" for i, w in enumerate(pick.choices(PROSE, k=120))), lang) for lang in ("n1", None, "n2", "n2", "n2")]
    rare = [(" ".join("".join(pick.choices("абвгдеиклмнорст", k=5)) for _ in range(90)) + ".", "ru")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(english + rare + noise)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in rules.keep_good_documents(table).collect()) == list(range(201))


def test_distance_runs_from_equal_to_disjoint():
    p, q = np.array([[0.5, 0.5, 0], [1, 0, 0]]), np.array([[0.5, 0.5, 0], [0, 0.5, 0.5]])
    assert np.allclose(rules.js_distance(p, q), [0, 1])


def test_the_classifier_learns_labels_that_it_has_not_seen(spark):
    pick = random.Random(3)
    good = [(2 * i, " ".join(pick.choices(PROSE, k=40)), 1) for i in range(80)]
    poor = [(2 * i + 1, " ".join(pick.choice(["buy!!", "w1n", "$$$", "cl1ck"]) for _ in range(40)), 0) for i in range(80)]
    table = spark.createDataFrame(good + poor + [(900, None, None), (901, "", None)], "doc_id long, text string, label int")
    texts, labels = table.drop("label"), table.select("doc_id", "label")
    how = classifier.Training(vectors=1 << 10)
    found = classifier.score_documents(texts, classifier.train(texts, labels.where("doc_id < 80"), how)).collect()
    scores = {r.doc_id: r.score for r in found}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(80, 160))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    untrained = classifier.train(texts, labels.where("label > 5"), how)
    assert {r.score for r in classifier.score_documents(texts, untrained).collect()} == {0.5}


def test_contained_items_are_found_exactly(spark, docs, rows):
    pick = random.Random(4)
    texts = [t for _, t, *_ in rows if t and len(t.split()) > 20]
    items = [(i, " ".join(pick.choice(texts).upper().split()[: pick.randrange(1, 25)])) for i in range(40)]
    items += [(1, "an item whose id another has too"), (40, None), (41, ""), (42, "aa " * 9), (43, "gg Nowhere"), items[0]]

    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def shingles(text, sizes=range(1, 6)):
        parts = words(text)
        return {tuple(parts[i : i + n]) for n in sizes if n for i in range(len(parts) - n + 1)}

    held: dict = {}
    for doc_id, text, *_ in rows:
        held.setdefault(doc_id, set()).update(shingles(text))
    expected = {}
    for doc_id, have in held.items():
        for item_id, text in items:
            want = shingles(text, [min(5, len(words(text)))])
            if want and len(want & have) >= 0.8 * len(want) - 1e-9:
                share = (len(want & have) / len(want), len(want & have), len(want))
                expected[doc_id, item_id] = max(share, expected.get((doc_id, item_id), share))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_shared / r.n_shingles, r.n_shared, r.n_shingles) for r in find_contained_items(docs, table).collect()}
    assert found == expected and len(found) > 5
    clean = drop_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, *_ in rows} - {d for d, _ in found if d is not None}
