"""Token ids of documents in ORC files.

ORC stores integers run-length encoded in stripes, which tasks read in
parallel.  Files are in order of the document id, and their row indexes
and Bloom filters on it let a reader of a few documents skip the rest.
"""

from __future__ import annotations

import zlib
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hackney.config import output_root
from hackney.llm import words as w
from hackney.llm.tokenizing import WordEncoder, tokenizer_file
from hackney.sources.tables import scan_parquet, table_path

END_ID = 1

# Texts are encoded in portions of about this many bytes.
PORTION_BYTES = 1 << 20


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
                 end_id: int = END_ID) -> DataFrame:
    """``docs`` with the token ids of each text, closed by ``end_id``, in column ``ids``.

    ``tokenizer`` is the path of a BPE file for lower-cased words.  A NULL
    or empty text has the end id alone.  A column named ``ids`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *[
            held.value.encode(piece, end_id) for piece in w.pieces(texts, PORTION_BYTES)]])

    return docs.withColumn(ids, encode(text))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = END_ID) -> None:
    """Write ``doc_id, ids`` of all ``docs`` to a new folder ``path``, by ascending id.

    Rows without an id come first; repeated ids stay next to each other.
    ``part`` numbers the files in order.
    """
    ordered = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (encode_texts(ordered, tokenizer, end_id=end_id)
     .select("doc_id", F.spark_partition_id().alias("part"), "ids")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("compression", "zstd").orc(path))


@F.arrow_udf(LongType())
def _crc32(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<u4")
    ends = np.cumsum(ids.value_lengths().to_numpy()).tolist()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip([0, *ends], ends)], pa.int64())


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold per document.

    ``start`` is the number of ids of all documents before it, ``n_tokens``
    its own number and ``ids_crc32`` their checksum as little-endian
    unsigned 32-bit integers.
    """
    read = spark.read.schema("doc_id long, part int, ids array<int>").orc(path)
    rows = read.select("doc_id", "part", F.size("ids").cast("long").alias("n_tokens"),
                       _crc32("ids").alias("ids_crc32"))
    parts = read.groupBy("part").agg(F.sum(F.size("ids")).alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size"))
                          .alias("before"))
    within = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(before, "part")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens",
                    "ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and return what they hold."""
    docs = scan_parquet(spark, table_path(data_dir, "documents"))
    path = f"{output_root(spark)}/token_files/{uuid4().hex}"
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    return token_index(spark, path)
