"""Read and write a corpus as shards of bit-packed token ids, sorted by document id.

The output directory contains ``shards/``, in the ``kernels.shards`` format, and ``manifest/``, a Parquet table with
one row per shard. The manifest is written last and lists only files from successful tasks, so orphaned
files from a lost executor are never read. Training code needs only numpy to read a shard, and
``TokenShard`` provides random access to any range of its token ids.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.llm.corpus import sanitize_utf8
from feedtide.llm.kernels.shards import read_shards, write_shards
from feedtide.llm.vocabulary import Vocabulary
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import MaterializedFrame

_SHARD_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    eos_id: int,
    shard_tokens: int = 2**28,
) -> None:
    """Tokenize ``(doc_id, text)`` rows, append ``eos_id`` to each, and write them to ``path``.

    ``path`` must not already contain a manifest. Token ids use the minimum bit width that fits the vocabulary and
    ``eos_id``. A shard is closed once it reaches ``shard_tokens`` tokens, and documents never span shards. Null or
    empty text is encoded as just ``eos_id``. Null document ids sort first, and rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    target = SharedPath(documents.sparkSession, path)
    if (target / "manifest").exists():
        raise FileExistsError(f"{path} already holds token files")
    (target / "shards").make_folder()
    bit_width = max(vocabulary.greatest_id, eos_id, 1).bit_length()
    write_partition = partial(
        write_shards,
        vocabulary.definition,
        eos_id,
        bit_width,
        (target / "shards").uri,
        shard_tokens,
    )
    sort_keys = ["doc_id", "text_hash"]
    sorted_documents = (
        documents.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))
        # Salt with the source partition id so that even exact duplicates can spread across range partitions.
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    shards = MaterializedFrame(
        sorted_documents.select("doc_id", "text").mapInArrow(
            write_partition, _SHARD_SCHEMA
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards.rows.withColumn("start", start_offset).write.parquet(
        str(target / "manifest")
    )
    shards.discard()


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each shard's ``file``, document id range, document and token counts, and global token offset ``start``."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``, one task per shard.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    shards = read_manifest(spark, path).select("file", "start")
    read_partition = partial(read_shards, (SharedPath(spark, path) / "shards").uri)
    repartitioned = shards.repartition(max(shards.count(), 1))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
