"""Companies named in headlines."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerlake.operators import mentions


def test_headlines_meet_only_the_companies_they_name(spark):
    # Made-up companies: every word belongs to many of them.
    companies = [(f"{a}{b}{c}", f"{a} {b} {c}") for a in "pqrst" for b in "uvwxy" for c in ("Co", "Inc.")]
    companies += [("PP", "p"), ("NONE", None), ("DOTS", "...")]
    titles = ["P U Co and q-v inc, then P u co", "T Y Corp", "u co", None]
    news = spark.createDataFrame([("puCo", str(i), t, None) for i, t in enumerate(titles)],
                                 "ticker string, news_id string, title string, event_time timestamp")
    listed = spark.createDataFrame(companies, "ticker string, company string")
    found = [(r.news_id, r.named_ticker, r.is_own) for r in mentions.company_mentions(news, listed).collect()]
    assert sorted(found) == [("0", "PP", False), ("0", "puCo", True), ("0", "qvInc.", False)]
    names = listed.select(mentions.words(F.col("company")).alias("name")).where(F.size("name") > 0)
    runs = [r.phrase for r in mentions.possible_names(news, names).collect()]
    assert sorted(runs) == [" p ", " p u co ", " q v inc ", " t y corp "]
