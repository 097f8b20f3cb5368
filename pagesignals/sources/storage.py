"""Exchange formats: headered CSV tables, per-model JSON metrics, the stored link graph.

All paths are taken as arguments and may be on any Hadoop-compatible file
system. Writes overwrite, so reruns replace earlier output.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": '""',
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["nullValue"] = "\0"  # stands for fields without anything in them, unlike quoted empty text
    return spark.read.schema(schema).options(**opts).option("mode", "FAILFAST").csv(path)


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()),
        T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("n_test", T.LongType()),
        T.StructField("n_pos_test", T.LongType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file through the Hadoop file system of ``path``."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the entries of a folder on any Hadoop file system."""
    fs, p = _fs(spark, path)
    return [str(st.getPath().toString()) for st in fs.listStatus(p)]


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None where there is none."""
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def source_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and modification time of a table's files; the table is one file or a folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length", "modificationTime")


def tables_version(spark: SparkSession, paths: list[str]) -> str:
    """A value that changes when a file of these tables is added, removed or rewritten."""
    found = [source_files(spark, p) for p in paths if path_exists(spark, p)]
    if not found:
        return "no files"
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = reduce(DataFrame.union, found).agg(F.count(F.lit(1)), F.sum(each)).first()
    return f"{row[0]} files, {row[1]}"


def save_metrics(spark: SparkSession, metrics: DataFrame, folder: str) -> list[str]:
    """One indented JSON document per model, ``<folder>/<model>.json``.

    Metrics hold one small row per model, so they are gathered on the driver.
    """
    written = []
    for row in metrics.select(*[f.name for f in METRICS_SCHEMA.fields]).collect():
        rec = row.asDict(recursive=True)
        path = f"{folder.rstrip('/')}/{rec['model']}.json"
        write_text_file(spark, path, json.dumps(rec, indent=2))
        written.append(path)
    return written


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """All metrics documents of a folder; malformed files are skipped, a missing name is the file stem."""
    schema = T.StructType(METRICS_SCHEMA.fields + [T.StructField("_corrupt", T.StringType())])
    raw = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .option("pathGlobFilter", "*.json")
        .json(folder)
        .select("*", F.col("_metadata.file_name").alias("_file"))
    )
    good = raw.filter(F.col("_corrupt").isNull())
    stem = F.regexp_replace("_file", r"\.json$", "")
    return good.select(
        F.coalesce(F.col("model"), stem).alias("model"),
        *[f.name for f in METRICS_SCHEMA.fields if f.name != "model"],
    )


def save_graph(vertices: DataFrame, edges: DataFrame, folder: str) -> None:
    vertices.write.mode("overwrite").parquet(f"{folder}/vertices")
    edges.write.mode("overwrite").parquet(f"{folder}/edges")


def load_or_build_graph(spark: SparkSession, folder: str, version: str, build) -> tuple[DataFrame, DataFrame]:
    """The graph stored for this ``version`` of the pages, or ``build()`` saved first.

    The version is cleared before the tables are replaced and written after
    them, so a graph whose writing was interrupted is built again.
    """
    mark = f"{folder}/version.txt"
    if read_text_file(spark, mark) != version:
        vertices, edges = build()
        write_text_file(spark, mark, "")
        save_graph(vertices, edges, folder)
        write_text_file(spark, mark, version)
    return spark.read.parquet(f"{folder}/vertices"), spark.read.parquet(f"{folder}/edges")
