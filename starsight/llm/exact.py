"""Exact duplicate documents, found by a stream that keeps one entry per distinct text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight.llm.storage import new_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def _located(documents: DataFrame) -> DataFrame:
    """Documents with their normalised text and the place (file and row) where the full bytes are found."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return documents.select("doc_id", normalised(F.col("text")).alias("normal"), place.alias("place"))


def follow(spark: SparkSession, source: str, state: str, digest=sha256, files_per_batch: int = 1000) -> DataFrame:
    """Take in all Parquet files of ``source`` that ``state`` has not seen, and return its entries.

    The stream keeps, per digest and without expiry, the smallest document id with
    the place of its text, and the number of documents; the entries live in RocksDB
    on the executors' disks and in ``state``, a folder all executors share. Each
    batch combines a digest's documents before the shuffle, so a text that fills a
    third of the corpus is one row per task. A batch that runs again after a failure
    replaces its own files, and a later call goes on where the last one stopped.

    Returns ``(digest, keeper: struct(doc_id, place), size)``.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Space reserved ahead for every partition's logs would outweigh small states.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    # A stream reads folders, or whatever files a pattern matches; as a pattern, the path may be either.
    arriving = session.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(f"{source[:-1]}[{source[-1]}]")
    # A missing id sorts last, so that a document with an id stays wherever there is one.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")
    entries = (
        _located(arriving)
        .select(digest(F.col("normal")).alias("digest"), order.alias("entry"))
        .groupBy("digest")
        .agg(F.min("entry").alias("keeper"), F.count("*").alias("size"))
    )
    query = (
        entries.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state}/stream")
        .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{state}/entries/batch={number}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = spark.read.schema(entries.schema).parquet(f"{state}/entries")
    # Both values only ever move one way, so the latest entry of a digest is its extreme one.
    return written.groupBy("digest").agg(F.min("keeper").alias("keeper"), F.max("size").alias("size"))


def exact_groups(spark: SparkSession, source: str, state: str | None = None, digest=sha256) -> DataFrame:
    """Every document of the Parquet files in ``source`` with the equal document that stays.

    Texts are equal when identical after ``normalised``; of equal ones the smallest
    ``doc_id`` stays (a NULL id only if there is no other; of repeated ids, the first
    by file and row). Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``, one
    row per document, repeated rows too; no documents give no rows.

    ``state`` is the folder that :func:`follow` keeps up to date; without one, a new
    folder is used. Each document whose digest was met before is compared with the
    kept document's whole text. Should two texts share a digest, their documents are
    grouped by text instead.
    """
    state = state or new_folder(spark, "exact")
    documents = _located(spark.read.schema(SCHEMA).parquet(source)).withColumn("digest", digest(F.col("normal")))
    if documents.isEmpty():
        entries = None
        return documents.select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha256(F.col("normal")).alias("text_sha256")
        )
    entries = follow(spark, source, state, digest)
    light = documents.select("doc_id", "place", "digest", sha256(F.col("normal")).alias("text_sha256"))
    shared = _shared_digests(documents, entries)
    known = entries.select("digest", F.col("keeper.doc_id").alias("keep_id"), F.col("keeper.place").alias("keep_place"), "size")
    if shared.isEmpty():
        return _result(light.join(known, "digest"))
    apart = (
        documents.join(shared, "digest", "left_semi")
        .groupBy("digest", "normal")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")).alias("keeper"), F.count("*").alias("size"))
        .select(sha256(F.col("normal")).alias("text_sha256"), F.col("keeper.doc_id").alias("keep_id"), F.col("keeper.place").alias("keep_place"), "size")
    )
    whole = light.join(shared, "digest", "left_anti").join(known, "digest")
    return _result(whole).unionByName(_result(light.join(shared, "digest", "left_semi").join(apart, "text_sha256")))


def _shared_digests(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Digests that stand for more than one text: some document differs from the kept one in its full bytes."""
    met = entries.where("size > 1").select("digest", F.col("keeper.place").alias("keep_place"))
    again = documents.join(met, "digest")
    kept = again.where("place = keep_place").select("digest", F.col("normal").alias("kept_normal"))
    hits = again.where("place <> keep_place").select("digest", "normal")
    return hits.join(kept, "digest").where("normal <> kept_normal").select("digest").distinct()


def _result(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "keep_id", F.col("size").alias("group_size"), (F.col("place") == F.col("keep_place")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all rows of the ``documents`` table in ``folder``."""
    return exact_groups(spark, f"{folder}/documents.parquet")
