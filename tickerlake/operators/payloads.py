"""Raw fetch responses to landed rows: price histories and news envelopes.

Responses are parsed on the executors against declared schemas with
``from_json``; a body that is not a valid envelope is kept aside (quarantined)
instead of failing the job, and one bad response never affects another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tickerlake.functions import local_date
from tickerlake.operators.dedupe import latest_bar_per_ticker
from tickerlake.operators.landing import broadcast_if_small
from tickerlake.schemas import LANDED_NEWS_COLUMNS, NEWS_ARTICLE, NEWS_ENVELOPE

_CORRUPT = "_corrupt_body"
_BODIES = StructType([StructField("bodies", ArrayType(NEWS_ENVELOPE)),
                      StructField(_CORRUPT, StringType())])


def land_latest_bars(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The newest bar per (run_date, requested ticker) of the watched tickers,
    labelled with its own local trading day as ``extracted_date``."""
    watched = broadcast_if_small(watchlist.select("ticker").distinct())
    bars = history.join(watched, "ticker", "left_semi")
    latest = latest_bar_per_ticker(bars)
    day = F.date_format(local_date(F.col("bar_time"), F.col("tz")), "yyyy-MM-dd")
    return latest.select("run_date", "ticker", "open", "high", "low", "close", "volume",
                         "dividends", "stock_splits", day.alias("extracted_date"))


def parse_envelopes(payloads: DataFrame) -> DataFrame:
    """Replace ``body`` by ``articles`` (the JSON text of each) where it is valid.

    Valid means the whole body is one JSON object whose ``articles`` field is an
    array (possibly empty). Empty text, ``null``, a bare array, truncated JSON, an
    HTML page or text after the closing brace are invalid: their ``articles`` are
    NULL and their body stays.
    """
    # The parser stops at the end of the first value; inside an array, whatever
    # follows the body is a second value or an error.
    wrapped = F.concat(F.lit('{"bodies": ['), "body", F.lit("]}"))
    parsed = payloads.withColumn("_parsed", F.from_json(
        wrapped, _BODIES, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"}))
    valid = F.col(f"_parsed.{_CORRUPT}").isNull() & (F.size("_parsed.bodies") == 1)
    judged = parsed.withColumn("articles", F.when(valid, F.col("_parsed.bodies")[0]["articles"]))
    return judged.withColumn("body", F.when(F.col("articles").isNull(), F.col("body"))).drop("_parsed")


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Responses whose body is not a valid article envelope.

    ``payloads`` are raw, or come from ``parse_envelopes``.
    """
    judged = payloads if "articles" in payloads.columns else parse_envelopes(payloads)
    return (judged.where(F.col("articles").isNull())
            .select("response_id", "run_date", "stock", "body"))


def flatten_articles(payloads: DataFrame) -> DataFrame:
    """One landed row per article of each valid envelope: twelve strings.

    ``payloads`` are raw, or come from ``parse_envelopes``. A NULL or mistyped
    object along a path (content, provider, canonicalUrl, thumbnail) gives NULL
    for that field only; the article is kept. Text is unchanged.
    """
    judged = payloads if "articles" in payloads.columns else parse_envelopes(payloads)
    articles = judged.select("stock", "run_date", F.explode("articles").alias("article")).select(
        "stock", "run_date", F.from_json("article", NEWS_ARTICLE, {"mode": "PERMISSIVE"}).alias("a"))
    content = F.col("a.content")
    return articles.select(
        F.col("stock"),
        F.col("a.id").alias("news_id"),
        content["title"].alias("title"),
        content["summary"].alias("summary"),
        content["pubDate"].alias("pub_date"),
        content["provider"]["displayName"].alias("provider"),
        content["providerPublishTime"].alias("provider_publish_time"),
        content["canonicalUrl"]["url"].alias("canonical_url"),
        content["thumbnail"]["originalUrl"].alias("thumbnail"),
        content["language"].alias("language"),
        content["region"].alias("region"),
        F.col("run_date").alias("scraped_date"),
    ).select(*LANDED_NEWS_COLUMNS)
