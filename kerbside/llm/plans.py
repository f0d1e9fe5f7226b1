"""Predefined ``(spark, data_dir)`` queries over the ``documents``, ``labels`` and ``embeddings`` tables.

Each query applies one operator to a whole table with its typical parameters. Where the operator returns
text or token IDs, the query reports their digest, which is enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (
    audit,
    exact,
    infilling,
    language,
    lines,
    mixing,
    packing,
    quality,
    recompression,
    search,
    simhash,
    suffixes,
)
from kerbside.plans import inputs

SOURCE_WEIGHTS = mixing.round_robin_weights(5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(inputs.path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(inputs.path(data_dir, "labels"))


def _fold_index(num_folds: int) -> Column:
    """Hash each document into one of ``num_folds`` folds, so that one can be held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% marked ``held_out``."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", (_fold_index(4) == 2).alias("held_out")
    )
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    predictions = language.identify_languages(docs.drop("lang"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document chunk."""
    chunks = packing.pack_documents(
        read_documents(spark, data_dir), sequence_length=2048, end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized data mix, capped at three epochs."""
    plan = mixing.plan_mix(
        read_documents(spark, data_dir), SOURCE_WEIGHTS, share=1.0, max_epochs=3
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th vector, quantised to steps of 1/1024."""
    embeddings = spark.read.parquet(inputs.path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", search.quantise(F.col("embedding"), 1024).alias("vector")
    )
    return search.find_top_k_matches(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return clusters.select("doc_id", fingerprint, "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once, and summarise the result per document."""
    cleaned = recompression.remove_repeated_passages(
        read_documents(spark, data_dir), min_words=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier, and summarise the result per document."""
    cleaned = suffixes.remove_repeated_bytes(
        read_documents(spark, data_dir), min_bytes=100
    )
    span_count = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share 80% of their words with an earlier line, and summarise the result per document."""
    cleaned = lines.remove_near_duplicate_lines(
        read_documents(spark, data_dir), threshold=0.8
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_removed", digest, "removed_lines")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and whether it is retained."""
    return exact.find_exact_duplicates(
        read_documents(spark, data_dir), with_digest=True
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle (FIM) split and format, with digests of the output and restored text."""
    examples = infilling.apply_fim(
        read_documents(spark, data_dir), percent=90, spm_percent=20, seed=1
    )
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.invert_fim(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% marked ``held_out``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _fold_index(5) == 0
    train_labels = (
        read_labels(spark, data_dir)
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = quality.score_quality(
        docs, quality.train_quality_model(docs, train_labels)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five common filters removes per source, at every step of all 120 filter orderings."""
    return audit.audit_documents(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
