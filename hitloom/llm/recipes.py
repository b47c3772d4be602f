"""Holdout split, pseudonymization key and tokenizer setup shared by the built-in queries and corpus pipeline."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, octet_length

from hitloom.llm import bpe, packing, quality
from hitloom.llm.byte_cnn import ByteCnn
from hitloom.llm.dataset import read_table

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.hitloom.pseudonyms.secret"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# Typical for prose. Only used to size the shards that are packed in parallel.
_BYTES_PER_TOKEN = 4


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of document IDs held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteCnn:
    """Train the quality classifier on the dataset's labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key set in ``PSEUDONYM_KEY_CONF``, or log a warning and fall back to a public demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key.encode()
    log.warning(
        "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
    )
    return b"public key for trials"


def pack_documents(documents: DataFrame, keep_ids: bool = True) -> DataFrame:
    """Tokenize and pack documents with byte-level BPE, returning each piece's checksum and sequence position.

    If ``keep_ids`` is false, only the checksum of the token IDs is kept, which avoids shuffling them.
    """
    tokenized = bpe.with_token_ids(
        documents.select("doc_id", "text"), bpe.vocabulary_path("byte_bpe_50k.json")
    )
    pieces = packing.split_into_pieces(
        tokenized, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).withColumn("ids_crc32", crc32("ids"))
    n_documents, total_bytes = documents.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    estimated_pieces = n_documents + (total_bytes or 0) // (
        _BYTES_PER_TOKEN * SEQUENCE_TOKENS
    )
    # Include the checksum so documents with null or duplicate IDs are also distributed across shards.
    key_cols = ("doc_id", "piece", "ids_crc32")
    return packing.pack_pieces(
        pieces if keep_ids else pieces.drop("ids"),
        SEQUENCE_TOKENS,
        estimated_pieces,
        identity=key_cols,
    )
