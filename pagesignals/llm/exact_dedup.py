r"""Exact duplicates by sorting the texts.

Texts are equal when they are identical after each run of blanks
(``[\x20\x09-\x0D]+``) became one space; null counts as empty. Rows are dealt
to range partitions by the start of the normalised text, its hash and a part
number. Spark picks the splitters from a sample, and sorts each partition
externally, so equal texts become neighbours and are compared in full there.

The part number comes from the row's identifier. It spreads a text that makes
up a large share of all rows over ``PARTS`` sort ranges; each range finds its
own smallest identifier, and the few range results are then joined by the
text's SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesignals.llm.storage import stored

#: Sort ranges over which the copies of one text are spread.
PARTS = 64
#: Leading characters that the sampled splitters hold; the hash orders the rest.
SPLITTER_CHARS = 24


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _content_sorted(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, list[str]]:
    """Rows range-partitioned by content, and the columns that equal rows of a part share."""
    text = normalised(F.col(text_col))
    keys = ["_start", "_hash", "_part"]
    dealt = docs.withColumns({
        "_start": F.substring(text, 1, SPLITTER_CHARS),
        "_hash": F.xxhash64(text),
        "_part": F.pmod(F.xxhash64(F.col(id_col)), F.lit(PARTS)),
    }).repartitionByRange(*keys)
    return dealt.withColumn("_text", text), [*keys, "_text"]


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the smallest identifier among the rows of equal text. Rows
    that repeat an identifier count in ``group_size``, and only one of them is
    kept. A null identifier sorts after all others; a group without any other
    has a null ``keep_id`` and keeps one row. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_raw"))
    dealt, same = _content_sorted(rows, "_id", "_raw")
    part = Window.partitionBy(*same)
    light = stored(
        dealt.select(
            "_id", "_part",
            F.sha2("_text", 256).alias("_sha"),
            F.min("_id").over(part).alias("_least"),
            F.count(F.lit(1)).over(part).alias("_rows"),
            F.row_number().over(part.orderBy(F.col("_id").asc_nulls_last())).alias("_n"),
        ),
        "copies",
    )
    text = Window.partitionBy("_sha")  # a row per part: PARTS rows at most
    groups = light.where("_n = 1").select(
        "_sha", "_part",
        F.min("_least").over(text).alias("keep_id"),
        F.sum("_rows").over(text).alias("group_size"),
        F.row_number().over(text.orderBy(F.col("_least").asc_nulls_last(), "_part")).alias("_first"),
    )
    return light.join(groups, ["_sha", "_part"]).select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        ((F.col("_first") == 1) & (F.col("_n") == 1)).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, with one row of each text: that of the smallest identifier."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
                       docs[id_col].alias("_id"), docs[text_col].alias("_raw"))
    dealt, same = _content_sorted(rows, "_id", "_raw")
    first = F.col("_id").asc_nulls_last()
    heads = (
        dealt.withColumn("_n", F.row_number().over(Window.partitionBy(*same).orderBy(first)))
        .where("_n = 1")
        .select("_row", "_id", F.sha2("_text", 256).alias("_sha"))
    )
    return (
        heads.withColumn("_n", F.row_number().over(Window.partitionBy("_sha").orderBy(first)))
        .where("_n = 1")
        .select("_row.*")
    )
