"""Exact de-duplication with an extendible-hash index kept as files in the shared folder.

Every text gets a 64-bit key.  The index holds one entry per distinct text, in
buckets that each cover a range of keys and have a folder each.  A directory maps
key prefixes to buckets: where a bucket holds more entries than it has room for, the
directory doubles its prefix there and the bucket splits in two, until it fits.  Tasks
own ranges of keys and chain the entries that collide on one key.  A lookup finds its
bucket in the directory, walks the chain of its key and compares length and all 32
bytes of the SHA-256 digest, so texts move over the network only as digests, and two
texts with the same 64-bit key stay apart.

The index outlives the batch it was built from: ``known_texts`` checks a later batch
against it and reads only the buckets that the batch falls into.

Copies are combined before they are shuffled: a text that makes up a third of
the corpus reaches its bucket as one row per map task.

Defined results: a NULL text is an empty text; of equal texts the row with the
largest doc_id stays (a NULL doc_id is smaller than any other); of rows that
repeat the winning doc_id exactly one stays.  Extra columns are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlake.llm.common import lower_ascii, new_folder, stored, text_key, without

#: The directory has at most 2 ** MAX_DEPTH cells, so it can always be broadcast.
MAX_DEPTH = 16
CHAIN = "array<struct<n_bytes int, digest binary, keep struct<doc_id {id}, row bigint>, copies bigint>>"


def hash_key(text: str) -> Column:
    """The key that a text has in the index."""
    return F.xxhash64(text)


def text_entries(docs: DataFrame) -> DataFrame:
    """One light row per document: doc_id, text_key (of the text as it is), key, n_bytes, digest, row."""
    texts = docs.select("doc_id", text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    normal = texts.withColumn("text", lower_ascii(F.col("text")))
    return normal.select(
        "doc_id",
        "text_key",
        hash_key("text").alias("key"),
        F.octet_length("text").alias("n_bytes"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )


def cell(key: str = "key") -> Column:
    """The first MAX_DEPTH bits of a key."""
    return F.shiftrightunsigned(F.col(key), 64 - MAX_DEPTH)


def build_directory(distinct_texts: DataFrame, capacity: int) -> DataFrame:
    """The directory: for each cell the depth of its bucket and the bucket's number, its first cell.

    A bucket of depth d covers all keys that share their first d bits.  Its
    depth is the smallest at which it holds ``capacity`` entries or fewer.  Cells
    without entries belong to the bucket that would take them.
    """
    held = distinct_texts.groupBy(cell().alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    cells = distinct_texts.sparkSession.range(2**MAX_DEPTH).withColumnRenamed("id", "cell")
    depths = F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH)))
    prefixes = cells.join(held, "cell", "left").select("cell", F.coalesce("n", F.lit(0)).alias("n"), depths.alias("depth"))
    prefixes = prefixes.withColumn("bucket", F.expr(f"shiftleft(shiftright(cell, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)"))
    fits = prefixes.groupBy("depth", "bucket").agg(F.sum("n").alias("held"), F.collect_list("cell").alias("cells"))
    fits = fits.where((F.col("held") <= capacity) | (F.col("depth") == MAX_DEPTH))
    per_cell = fits.select("depth", "bucket", F.explode("cells").alias("cell"))
    return per_cell.groupBy("cell").agg(F.min(F.struct("depth", "bucket")).alias("b")).select("cell", "b.depth", "b.bucket")


def write_index(entries: DataFrame, path: str, capacity: int = 16384) -> None:
    """Writes the index of ``entries`` to the new folder ``path``: its directory and a folder for each bucket.

    Buckets have room for ``capacity`` entries, or for more where the directory would need over 2 ** 14 of them.
    """
    distinct_texts = stored(
        entries.groupBy("key", "n_bytes", "digest").agg(
            F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("copies")
        ),
        "exact-texts",
    )
    room = max(capacity, distinct_texts.count() >> 14)
    build_directory(distinct_texts, room).coalesce(1).write.parquet(f"{path}/directory")
    chains = (
        in_buckets(distinct_texts, path)
        .repartitionByRange("key")
        .groupBy("bucket", "key")
        .agg(F.collect_list(F.struct("n_bytes", "digest", "keep", "copies")).alias("chain"))
    )
    chains.write.partitionBy("bucket").parquet(f"{path}/buckets")


def in_buckets(entries: DataFrame, path: str) -> DataFrame:
    """``entries`` with the bucket that the directory gives their key."""
    directory = entries.sparkSession.read.parquet(f"{path}/directory").select("cell", "bucket")
    return entries.withColumn("cell", cell()).join(F.broadcast(directory), "cell").drop("cell")


def read_buckets(spark: SparkSession, path: str, id_type: str) -> DataFrame:
    """The index at ``path``: bucket, key and the key's chain of distinct texts."""
    return spark.read.schema(f"key long, chain {CHAIN.format(id=id_type)}, bucket long").parquet(f"{path}/buckets")


def looked_up(entries: DataFrame, chains: DataFrame) -> DataFrame:
    """``entries`` with ``hit``, the entry of the same text in its key's chain, or NULL."""
    return entries.join(chains, ["bucket", "key"], "left").withColumn(
        "hit", F.expr("get(filter(chain, e -> e.n_bytes = n_bytes AND e.digest = digest), 0)")
    )


def exact_duplicates(docs: DataFrame, capacity: int = 16384, index: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256, text_key.

    The index stays in the new folder ``index`` if one is named.
    """
    spark = docs.sparkSession
    entries = stored(text_entries(docs), "exact-entries")
    path = index or new_folder(spark, "exact-index")
    write_index(entries, path, capacity)
    # Only keys that several documents share need a lookup; the others keep themselves.
    shared = (F.size("chain") > 1) | (F.col("chain")[0]["copies"] > 1)
    chains = read_buckets(spark, path, docs.schema["doc_id"].dataType.simpleString()).where(shared)
    return looked_up(in_buckets(entries, path), chains).select(
        "doc_id",
        F.when(F.col("hit").isNull(), F.col("doc_id")).otherwise(F.col("hit.keep.doc_id")).alias("keep_id"),
        F.coalesce("hit.copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("hit").isNull() | (F.col("hit.keep.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def known_texts(docs: DataFrame, index: str) -> DataFrame:
    """Which rows of a later batch hold a text that the index in the folder ``index`` has.

    One row per row of ``docs`` (doc_id, text): doc_id, known, known_id (the document that stays for
    that text in the indexed batch; NULL for new texts), text_key.
    """
    spark = docs.sparkSession
    entries = stored(in_buckets(text_entries(docs), index), "exact-batch")
    # At most one number per cell of the directory; Spark then opens only these folders.
    needed = [r.bucket for r in entries.select("bucket").distinct().collect()]
    chains = read_buckets(spark, index, docs.schema["doc_id"].dataType.simpleString()).where(F.col("bucket").isin(needed))
    return looked_up(entries, chains).select(
        "doc_id", F.col("hit").isNotNull().alias("known"), F.col("hit.keep.doc_id").alias("known_id"), "text_key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, with all their columns."""
    marks = stored(exact_duplicates(docs).select("doc_id", "text_key", "kept"), "exact-marks")
    rest = without(docs, marks.where(~F.col("kept")))
    # Where one row repeats under one id and text, that pair is both kept and dropped.
    repeated = (
        marks.groupBy("doc_id", "text_key")
        .agg(F.bool_or("kept").alias("stays"), F.bool_and("kept").alias("alone"))
        .where("stays AND NOT alone")
    )
    keys = stored(repeated.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")), "exact-repeats")
    if keys.isEmpty():
        return rest
    same = docs["doc_id"].eqNullSafe(keys["__id"]) & (text_key() == keys["__key"])
    return rest.unionByName(docs.join(keys, same, "left_semi").dropDuplicates(["doc_id", "text"]))
