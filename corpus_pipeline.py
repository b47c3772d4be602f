"""From raw documents to packed training sequences: filter, clean, deduplicate, pseudonymize and pack.

Each stage takes the Spark session, the previous stage's output and the dataset directory. Every stage except
the last preserves its input columns, including extra ones, and keeps ``n_chars`` in sync with the text. No
stage truncates long text, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from hitloom.llm import line_dedup, near_dedup, pseudonyms, quality, recipes
from hitloom.llm.dataset import read_table
from hitloom.workspace import new_scratch_path, materialize, temporary_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is scored as empty; duplicates get the same result."""
    return quality.drop_low_quality(docs, recipes.train_quality_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source, and drop documents that contain only boilerplate.

    Documents with null or empty text, or without a source, pass through unchanged. Duplicate documents count
    as one page, since the next stage is responsible for deduplicating them.
    """
    rule = line_dedup.BoilerplateRule(count_copies=False)
    cleaned_df = line_dedup.drop_boilerplate(
        _pack_extra_columns(docs, "doc_id", "source"), "source", rule
    )
    return _restore_columns(
        cleaned_df.filter((col("n_dropped_lines") == 0) | col("text").rlike(r"\S")),
        docs,
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked at 80% similarity of five-word shingles.

    Duplicate rows collapse to one. Documents with no words or no ID are never treated as duplicates and are kept.
    """
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null or empty text is unchanged."""
    return _restore_columns(
        pseudonyms.pseudonymize(
            _pack_extra_columns(docs), recipes.get_pseudonym_key(spark)
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk each row's tokens and pack them, stored by sequence. Null or empty text yields only an end token."""
    return recipes.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", keep_one_of_each),
    ("pii_pseudonyms", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents and return the final output.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so executor loss never
    recomputes an earlier stage. Only the final table is retained; :func:`run_and_save_stages` retains them all.
    """
    with temporary_folder(spark, "corpus") as temp_dir:
        intermediate_paths = [f"{temp_dir}/{name}" for name, _ in STAGES[:-1]]
        return _run_stages(
            spark, sf_dir, [*intermediate_paths, new_scratch_path(spark, "sequences")]
        )


def run_and_save_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like :func:`run`, but save each stage's output as a new table at ``<output_dir>/<stage>``."""
    return _run_stages(spark, sf_dir, [f"{output_dir}/{name}" for name, _ in STAGES])


def _run_stages(spark: SparkSession, sf_dir: str, output_paths: list[str]) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for (_, stage), path in zip(STAGES, output_paths):
        docs = materialize(stage(spark, docs, sf_dir), path)
    return docs


def _pack_extra_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the text and required columns, nesting the rest in a struct so added columns can't overwrite them."""
    return docs.select(
        *required_cols, "text", struct("*").dropFields("text").alias("rest")
    )


def _restore_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the schema of ``docs``, with the updated text and a recomputed ``n_chars``."""
    return (
        packed_df.select("rest.*", "text")
        .withColumn("n_chars", length("text"))
        .to(docs.schema.toNullable())
    )


def main() -> None:
    """Run the pipeline from the command line. Cluster settings come from ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder that gets a table for each stage")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("hitloom corpus")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run_and_save_stages(spark, args.dataset, args.output)


if __name__ == "__main__":
    main()
