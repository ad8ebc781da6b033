"""Cached token counting, which avoids re-encoding the same content with the same tokenizer."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, struct, unhex

from dealmill.llm import frames
from dealmill.llm.vocabularies import Vocabulary, encodable_text, load_vocabulary
from dealmill.sources.storage import Storage

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens bigint"


class TokenCountCache:
    """Token counts keyed by content digest, in an append-only Parquet folder per tokenizer version.

    Appends are atomic. Concurrent jobs may write the same digest twice, with the same count;
    these entries are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_version: str):
        self._spark, self._storage = spark, Storage(spark)
        self._folder = f"{folder.rstrip('/')}/tokenizer={tokenizer_version}"

    def read(self) -> DataFrame:
        """Return ``n_tokens`` for each cached ``digest``."""
        paths = [
            f"{self._folder}/{name}"
            for name in self._storage.find(self._folder, "write=*")
        ]
        entries = self._spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(*paths)
        return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, entries: DataFrame) -> None:
        """Append token counts to the cache."""
        self._storage.append(self._folder, None, entries.write.parquet)


def _encode_and_count(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocabulary = frames.broadcast_to_workers(texts.sparkSession, vocabulary)

    def count_batch(batch: pa.RecordBatch) -> frames.Columns:
        _, offsets = broadcast_vocabulary.value.encode(batch["text"])
        return [batch["digest"], np.diff(offsets)]

    return frames.map_batches(
        texts.select("text", "digest"), count_batch, _CACHE_ENTRY_SCHEMA
    )


def count_tokens(
    documents: DataFrame, vocabulary_path: str, cache_folder: str
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, without special tokens.

    The SHA-256 digest of the normalised content (null as empty, invalid UTF-8 as U+FFFD) is looked
    up in ``cache_folder`` for this tokenizer version. One document per missing digest is encoded,
    and its count is eagerly appended to the cache. If there are no cache misses, no text is
    shuffled or encoded. Every row gets a count, regardless of its ``doc_id``.
    """
    spark = documents.sparkSession
    vocabulary = load_vocabulary(spark, vocabulary_path)
    cache = TokenCountCache(spark, cache_folder, vocabulary.version)
    key = frames.document_key()
    texts = documents.select(*frames.alias_columns(key), encodable_text().alias("text"))
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = frames.stored(texts.select(*key, digest).distinct())

    with frames.interim_tables(spark) as materialize:
        representatives = digests.groupBy("digest").agg(
            F.min(struct(*key)).alias("holder")
        )
        cache_misses = materialize(
            representatives.join(cache.read(), "digest", "left_anti").select(
                "digest", "holder.*"
            )
        )
        if not cache_misses.isEmpty():
            uncached_texts = texts.join(cache_misses, list(key)).dropDuplicates(
                list(key)
            )
            cache.append(_encode_and_count(uncached_texts, vocabulary))

    counts = frames.salted_join(digests, cache.read(), ["digest"], list(key))
    n_bytes = octet_length(frames.text_or_empty()).cast("bigint")
    joined, struct_col = frames.left_join_as_struct(
        documents.withColumn("n_bytes", n_bytes), key, counts
    )
    return joined.withColumn("n_tokens", col(struct_col)["n_tokens"]).drop(struct_col)
