"""Co-mention graph and near-duplicate headlines against brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
from pyspark.sql import functions as F
from tickerlake.operators import graph, learning
from tickerlake.session import work_folder

# Made-up stories: article id -> tickers it was fetched under.
STORIES = {"n1": ["A", "B"], "n2": ["B", "C", "D"], "n3": ["A", "B"], "n4": ["E", "F"],
           "n5": ["G"], "n6": ["C", "D"], "n7": ["F", "E", "H"]}


def _rows(spark):
    rows = [(nid, t) for nid, tickers in STORIES.items() for t in tickers]
    rows += [("n1", "A"), (None, "Z")]
    return spark.createDataFrame(rows, "news_id string, ticker string")


def test_components_match_union_find(spark):
    out = {r.ticker: (r.component, r.size) for r in graph.linked_components(
        spark, graph.memberships(_rows(spark)), work_folder(spark, "cc")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for tickers in STORIES.values():
        for a, b in itertools.combinations(tickers, 2):
            parent[find(a)] = find(b)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    expected = {t: (min(g), len(g)) for g in groups.values() for t in g}
    assert out == expected


def test_rank_matches_dense_power_iteration(spark):
    nodes = sorted({t for ts in STORIES.values() if len(ts) > 1 for t in ts})
    index = {t: i for i, t in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for tickers in STORIES.values():
        for a, b in itertools.permutations(set(tickers), 2):
            w[index[a], index[b]] += 1
    transition = w / w.sum(axis=1, keepdims=True)
    rank = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        rank = 0.15 / len(nodes) + 0.85 * transition.T @ rank
    got = {r.ticker: r.rank for r in graph.random_walk_rank(
        spark, graph.memberships(_rows(spark)), work_folder(spark, "rank")).collect()}
    assert set(got) == set(nodes)
    for t in nodes:
        assert abs(got[t] - rank[index[t]]) < 1e-7
    assert abs(sum(got.values()) - 1) < 1e-9


def _shingles(title):
    words = headlines_words(title)
    if len(words) < 3:
        return set(words)
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def headlines_words(title):
    import re
    import unicodedata
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", title).lower())


def test_training_computes_its_examples_once(spark):
    # Made-up bars: those with the word "up" close higher.
    computed = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def words(n):
        computed.add(1)
        return ["up" if n % 2 else "down", f"w{n % 3}"]

    examples = spark.range(40).select(
        (F.lit(learning.CUTOFF) + F.make_dt_interval(F.col("id").cast("int") - 30)).alias("event_time"),
        words("id").alias("words"), (F.col("id") % 2).cast("double").alias("label"))
    scores = learning.train_and_score(spark, examples, f"{work_folder(spark, 'model')}/model")
    assert {r.split: (r.examples, r.accuracy) for r in scores.collect()} == {
        "train": (30, 1.0), "test": (10, 1.0)}
    assert computed.value == 40


def test_bars_whose_articles_have_no_word_stay_examples(spark):
    day = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame(
        [("A", day, "Up, up!", "now", None), ("A", day, "Now", None, "P"), ("B", day, "...", None, None),
         ("C", day, None, None, None)],
        "ticker string, event_time timestamp, title string, summary string, provider string")
    bars = spark.createDataFrame([(t, day, "GAIN") for t in "ABC"],
                                 "ticker string, event_time timestamp, day_status string")
    found = learning.bar_examples(events, bars).collect()
    assert {r.ticker: sorted(r.words) for r in found} == {"A": ["now", "p", "up"], "B": []}
