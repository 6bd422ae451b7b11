"""Fixity audit of web archives: hash trees over records, compared between replicas.

Records are WARC response records in files.  Their hashes are the leaves of a tree whose inner nodes
cover ever larger ranges of byte offsets, up to the whole file.  Two replicas whose roots agree are the
same; otherwise only the branches that differ are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Inner nodes cover 2**bits bytes of a file; the last level is the file as a whole.
RANGE_BITS = (16, 20, 24, 28, 62)
#: Records in a file on average.
FILE_RECORDS = 1000


def warc_records(pages: DataFrame, date: str = "2024-01-01T00:00:00Z", file_records: int = FILE_RECORDS) -> DataFrame:
    """Write each page as a WARC response record: ``file, offset, record``.

    ``pages`` has ``page_id, url, html``.  Pages are dealt to files by a hash and stand there by
    page_id; nulls are written as empty.  Header values lose their line breaks.
    """
    files = max(1, -(-pages.count() // file_records))
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\r\n]+", " ")
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), number, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {date}"),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(html)),
    )
    record = F.encode(F.concat(head, F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n")), "UTF-8")
    rows = pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).alias("file"), "page_id", record.alias("record"))
    order = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(order), F.lit(0))
    return rows.select("file", offset.alias("offset"), "record")


def write_hash_tree(records: DataFrame, path: str) -> None:
    """Store the hash tree of ``records`` (file, offset, record) in a new folder.

    The folder has one partition per ``level``: 0 holds records, the others offset ranges, each
    with its number ``place`` and ``hash``.  A missing record content counts as empty.
    """
    content = F.coalesce(F.col("record"), F.lit(b""))
    leaves = records.groupBy("file", F.col("offset").alias("place")).agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(F.sha2(content, 256))), " "), 256).alias("hash")
    )
    leaves.withColumn("level", F.lit(0)).write.partitionBy("level").parquet(path)
    spark, below = records.sparkSession, 0
    for level, bits in enumerate(RANGE_BITS, 1):
        children = spark.read.parquet(f"{path}/level={level - 1}")
        listed = F.array_sort(F.collect_list(F.struct("place", "hash")))
        listed = F.transform(listed, lambda c: F.concat_ws(":", c["place"], c["hash"]))
        nodes = children.groupBy("file", F.shiftright("place", bits - below).alias("place"))
        nodes.agg(F.sha2(F.array_join(listed, " "), 256).alias("hash")).write.parquet(f"{path}/level={level}")
        below = bits


def compare_hash_trees(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Records in which two replicas differ: ``file, offset, status, first_hash, second_hash``.

    ``status`` is ``changed``, or ``missing`` from the first or second replica.  Starting from the files'
    roots, each level is read only below nodes that differ.
    """
    bits = (0, *RANGE_BITS)
    differing = None
    for level in range(len(RANGE_BITS), -1, -1):
        sides = []
        for path, name in ((first, "first_hash"), (second, "second_hash")):
            nodes = spark.read.parquet(f"{path}/level={level}").withColumnRenamed("hash", name)
            if differing is not None:
                nodes = nodes.withColumn("parent", F.shiftright("place", bits[level + 1] - bits[level]))
                nodes = nodes.join(differing, ["file", "parent"], "left_semi").drop("parent")
            sides.append(nodes)
        found = sides[0].join(sides[1], ["file", "place"], "full").where(~F.col("first_hash").eqNullSafe(F.col("second_hash")))
        differing = found.select("file", F.col("place").alias("parent"))
    status = F.when(F.col("first_hash").isNull(), "missing from first").when(F.col("second_hash").isNull(), "missing from second")
    return found.select("file", F.col("place").alias("offset"), status.otherwise("changed").alias("status"), "first_hash", "second_hash")
