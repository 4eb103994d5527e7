"""Documents with equal text, apart from white space.

Each text is reduced to a digest of what remains without white space. A
Misra-Gries pass finds every digest that at least HEAVY_SHARE of the rows have,
at most 1 / HEAVY_SHARE of them. Their groups are counted exactly, aggregated
before the shuffle, and the winners are broadcast, so no row of a hot group is
moved. All other digests meet their winner in an ordinary shuffled join.

Of a group stays the row whose original text has the most code points, then the
one with the smallest id (a NULL id comes last). Exactly one row stays, also
when rows repeat in full.

Defined results: a NULL text counts as empty, and all blank texts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.tables import read_table
from tickerlake.session import work_folder
from tickerlake.sources import sinks

HEAVY_SHARE = 0.001


def _winners(rows: DataFrame) -> DataFrame:
    """(text_sha256, best, group_size) of every digest in ``rows``."""
    order = F.struct((-F.col("n_chars")).alias("longest"), F.col("id").isNull().alias("unnamed"),
                     "id", "row")
    return rows.groupBy("text_sha256").agg(F.min(order).alias("best"),
                                           F.count(F.lit(1)).alias("group_size"))


def equal_texts(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text", heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    rows = sinks.materialize(spark, docs.select(
        F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.char_length(text).alias("n_chars"),
        F.sha2(bare.cast("binary"), 256).alias("text_sha256")), work_folder(spark, "equal_texts"))
    heavy = rows.freqItems(["text_sha256"], heavy_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    heavy = sinks.materialize(
        spark, _winners(rows.join(F.broadcast(heavy), "text_sha256", "left_semi")),
        work_folder(spark, "heavy_texts"))
    light = rows.join(F.broadcast(heavy), "text_sha256", "left_anti")
    found = rows.join(F.broadcast(heavy), "text_sha256").unionByName(
        light.join(_winners(light), "text_sha256"))
    return found.select(F.col("id").alias(id_column), F.col("best.id").alias("keep_id"),
                        "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
                        "text_sha256")


def document_equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return equal_texts(spark, read_table(spark, folder, "documents"))
