"""Operators on documents against brute-force versions, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from tickerlake.llm import (
    codec, decontaminate, exact_dedup, language, lm_scores, quality, simhash,
    token_counts,
)
from tickerlake.llm.bpe import Vocabulary

# Made-up texts: copies, near copies, odd white space, signs, other scripts, special tokens.
LONG = " ".join(f"w{i * i % 977}" for i in range(400))
ROWS = [
    (1, "The cat sat on the mat.\nIt was warm."), (2, "The  cat sat on the mat.\n\tIt was warm. "),
    (2, "The  cat sat on the mat.\n\tIt was warm. "), (3, None), (4, ""), (5, " \n\t "),
    (6, LONG), (7, LONG.replace("w9 ", "changed ", 1)), (8, "漢字かな 🙂 <|endoftext|> aaaaaaaaa's"),
    (None, "A row without an id\x00  and   inner \n space"), (9, "1234 !!! ???"), (10, LONG),
]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equal_texts(spark, docs, empty):
    rows = exact_dedup.equal_texts(spark, docs).collect()
    bare = Counter(re.sub(r"[\x20\x09-\x0d]", "", t or "") for _, t in ROWS)
    assert len(rows) == len(ROWS) and sum(r.kept for r in rows) == len(bare)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): n for t, n in bare.items()}
    assert all(by_digest[r.text_sha256] == r.group_size for r in rows)
    assert {r.keep_id for r in rows if r.doc_id in (1, 2)} == {2}  # the longest original
    assert {r.keep_id for r in rows if r.doc_id in (3, 4, 5)} == {5}
    assert exact_dedup.equal_texts(spark, empty).count() == 0


def test_hot_digests_give_the_same_groups(spark):
    rows = spark.range(400).selectExpr("id as doc_id", "if(id % 2 = 0, 'same', string(id)) as text")
    for share in (0.001, 0.3):
        found = exact_dedup.equal_texts(spark, rows, heavy_share=share)
        assert found.where("kept").count() == 201
        assert found.where("group_size = 200 and keep_id = 0").count() == 200


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    many = [(i, " ".join(f"v{(i // 8) * 31 + j}" for j in range(60)) + f" {i % 8}") for i in range(200)]
    frame = spark.createDataFrame(many, SCHEMA)
    rows = simhash.near_duplicates(spark, frame, tile_rows=16).collect()
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    group = {r.doc_id: r.doc_id for r in rows}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    for _ in rows:  # the least id spreads over links
        group = {a.doc_id: min(group[b.doc_id] for b, n in zip(rows, line) if n)
                 for a, line in zip(rows, near)}
    assert {r.doc_id: r.component_id for r in rows} == group
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, docs).collect()}
    assert found[3].fingerprint == 0 and found[5].component_id == 3
    assert found[7].component_id == found[10].component_id == 6
    assert simhash.near_duplicates(spark, empty).count() == 0


def test_tokens_match_the_library(spark, docs, empty, vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in ROWS]
    vocabulary = Vocabulary.read(vocabulary_file)
    encoded = codec.encode(spark, docs, vocabulary)
    assert sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=repr) == sorted(expected, key=repr)
    assert sorted((r.text or "", r.decoded) for r in codec.decode(spark, encoded, vocabulary).collect()
                  ) == sorted((t or "", t or "") for _, t in ROWS)
    counted = token_counts.count_tokens(spark, docs.selectExpr("*", "'x' as n_tokens"), vocabulary)
    assert Counter((r.doc_id, r.n_tokens) for r in counted.collect()) == Counter(
        (i, len(t)) for i, t in expected)
    assert codec.encode(spark, empty, vocabulary).count() == 0


def test_leaks_are_found_also_when_edited(spark, docs, empty):
    item = "how many of the seven grey boats left the harbour before the storm reached its wall"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "two words")],
                                      "item_id long, text string")
    edited = item.replace("grey", "green").replace("reached its", "finally reached the")
    rows = docs.union(spark.createDataFrame([
        (20, f"{LONG} {item.upper()}! {LONG}"), (21, f"intro {edited} outro"),
        (22, "the harbour before the dawn, many of the boats")], SCHEMA))
    found = decontaminate.find_leaks(spark, rows, benchmark).selectExpr("doc_id", "inline(leaks)")
    scores = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    assert set(scores) == {(20, 1), (21, 1)} and scores[20, 1] == 1 and 0.5 < scores[21, 1] < 1
    assert decontaminate.find_leaks(spark, empty, benchmark).count() == 0
    assert decontaminate.find_leaks(spark, docs, benchmark.limit(0)).count() == len(ROWS)


def test_an_edited_leak_is_found_whatever_else_is_common(spark):
    words = [f"q{i}" for i in range(20)]
    edited = [f"new{i}" if i in (3, 7, 11, 15) else w for i, w in enumerate(words)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    for copies in (0, 1, 30):
        texts = [(0, f"lead {' '.join(edited)} tail")] + [(1, " ".join(words))] * copies
        found = decontaminate.find_leaks(spark, spark.createDataFrame(texts, SCHEMA), benchmark)
        leaks = found.selectExpr("doc_id", "inline(leaks)").collect()
        assert Counter((r.doc_id, r.score) for r in leaks) == Counter([(0, 0.6)] + [(1, 1.0)] * copies)


def test_languages(spark, docs, empty):
    english = "the ship and the crew were ready when the wind turned"
    german = "das schiff und die mannschaft waren bereit als der wind drehte"
    labelled = spark.createDataFrame([("en", english)] * 5 + [("de", german)] * 5 + [(None, "x"), ("en", None)],
                                     "lang string, text string")
    rows = spark.createDataFrame([(1, "when the crew turned"), (2, "als die mannschaft drehte"),
                                  (3, None), (4, "12 !"), (5, f"{english} " * 9 + f"{german} " * 4)], SCHEMA)
    found = {r.doc_id: r for r in language.detect(spark, rows, language.learn(labelled)).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "en"]
    assert {x.lang for x in found[5].languages} == {"en", "de"} and 0.5 < found[5].score < 0.9
    unlabelled = language.detect(spark, docs, language.learn(labelled.limit(0)))
    assert unlabelled.where("lang_pred = 'und' and score = 0").count() == len(ROWS)


def test_every_text_with_a_letter_has_a_language(spark):
    labelled = spark.createDataFrame([("en", "a ship and a crew")] * 5 + [("de", "ein schiff q")],
                                     "lang string, text string")
    rows = spark.createDataFrame([(1, "A."), (2, "Q4 2019"), (3, "X1 Y2 " * 50), (4, "漢"), (5, "4 2019.")],
                                 SCHEMA)
    found = language.detect(spark, rows, language.learn(labelled)).collect()
    assert {r.doc_id: (r.lang_pred, r.score) for r in found} == {
        1: ("en", 1), 2: ("de", 1), 3: ("en", 1), 4: ("en", 1), 5: ("und", 0)}


def test_scores_equal_a_plain_model(spark, docs, empty):
    rows = lm_scores.score(spark, docs.selectExpr("doc_id as id", "text"),
                           "case when id is null or id = 10 then 0 when id = 7 then 2 else 1 end").collect()
    tokens = [(i, (t or "").encode().lower().split() + [b""]) for i, t in ROWS]
    counts = Counter(w for i, ws in tokens if i not in (None, 10) for w in ws)
    total, types = sum(counts.values()), len(counts)
    base = Counter((i, len(ws), sum(w in counts for w in ws), round(float(sum(np.log10(
        (counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in ws)), 6)) for i, ws in tokens)
    assert base == Counter((r.id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows)
    assert {r.train_tokens for r in rows} == {total}
    seen = next(r for r in rows if r.id == 10)
    assert seen.base_score < seen.score < 0  # pairs of a known text are no surprise
    assert lm_scores.score(spark, empty.selectExpr("doc_id as id", "text"), "1").count() == 0


def test_grades_on_held_out_texts(spark, empty):
    # Made-up ratings: texts with "awful" are graded 0, with "dull" 1, others 2.
    words = {0: "awful", 1: "dull", 2: "fine"}
    rows = [(i, f"{words[i % 3]} text {i * 7 % 50} about {i * 11 % 60}", i % 3) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.learn(frame, frame.where("doc_id < 600").select("doc_id", "grade"))
    found = quality.grade(spark, frame.where("doc_id >= 600"), model).collect()
    assert np.mean([round(r.expected_grade) == r.grade for r in found]) > 0.95
    assert all(r.reaches == sorted(r.reaches, reverse=True) for r in found)
    assert quality.grade(spark, empty, model).count() == 0
    with pytest.raises(ValueError):
        quality.learn(empty, frame.select("doc_id", "grade"))
