"""Built-in corpus queries over a dataset directory. Each has the signature ``(spark, data_dir) -> DataFrame``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from hitloom.functions.columns import floor_div, alias_columns
from hitloom.llm import (
    bpe,
    line_dedup,
    near_dedup,
    neighbours,
    pseudonyms,
    quality,
    recipes,
    url_filter,
)
from hitloom.llm.dataset import read_table

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    config = near_dedup.SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_dedup.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    model = recipes.train_quality_model(spark, data_dir)
    scored = quality.with_quality_score(read_table(spark, data_dir, "documents"), model)
    predicted = (col("score") >= quality.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        *alias_columns(
            held_out=recipes.is_held_out(), score="score", predicted=predicted
        ),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose ID is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across documents from the same source."""
    cleaned = line_dedup.drop_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    vocabulary_path = bpe.vocabulary_path("word_bpe_49k.json")
    return bpe.with_round_trip(
        read_table(spark, data_dir, "documents"), vocabulary_path
    ).select(
        "doc_id",
        *alias_columns(n_tokens=floor_div(length("ids"), bpe.ID_BYTES)),
        *alias_columns(
            ids_sha256=sha2("ids", 256), decoded_sha256=sha2("decoded", 256)
        ),
    )


def pseudonymous_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and replacement spans."""
    pseudonymized = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"), recipes.get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        *alias_columns(n_pseudonyms="bigint(size(pseudonyms))"),
        "pseudonyms",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token training sequences."""
    return recipes.pack_documents(
        read_table(spark, data_dir, "documents"), keep_ids=False
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on ``URL_RULES``, redirects and canonical links."""
    rules = spark.sql(
        f"VALUES {', '.join(map(repr, URL_RULES))} AS rules(host, path, verdict)"
    )
    return url_filter.classify_pages(read_table(spark, data_dir, "pages"), rules)
