"""Companies that headlines name.

Names are looked up whole: a headline's runs of words that start like a name and are as
long as one meet the companies of exactly that name. However many names share a word, a
headline never meets a company that it doesn't name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.landing import broadcast_if_small

WORD = r"[\p{L}\p{Nd}]+"


def words(text: Column) -> Column:
    """The runs of letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _phrase(of_words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(of_words, " "), F.lit(" "))


def possible_names(news: DataFrame, names: DataFrame) -> DataFrame:
    """Every news row with each run of words in its title that can be one of ``names``.

    ``names`` has the words of each ``name``. A run that occurs twice in a title counts once.
    """
    starts = names.select(F.col("name")[0].alias("word"), F.size("name").alias("length")).distinct()
    titles = news.select("ticker", "news_id", "title", "event_time", words(F.col("title")).alias("words"))
    begun = titles.select("*", F.posexplode("words").alias("at", "word")).join(
        broadcast_if_small(starts), "word").where("at + length <= size(words)")
    run = _phrase(F.slice("words", F.col("at") + 1, F.col("length")))
    before = _phrase(F.slice("words", F.lit(1), F.col("at") + F.col("length") - 1))
    return begun.where(~F.contains(before, run)).select(
        "ticker", "news_id", "title", "event_time", run.alias("phrase"))


def company_mentions(news: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per news row and company whose words stand in its title, in order.

    ``companies`` has ``ticker`` and ``company``; one without any word is never named.
    """
    names = companies.select(F.col("ticker").alias("named_ticker"), words(F.col("company")).alias("name")
                             ).where(F.size("name") > 0)
    found = possible_names(news, names).join(
        names.select("named_ticker", _phrase(F.col("name")).alias("phrase")), "phrase")
    return found.select("ticker", "news_id", "title", "event_time", "named_ticker",
                        F.col("ticker").eqNullSafe(F.col("named_ticker")).alias("is_own"))
