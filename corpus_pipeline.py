"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns and their values. Every stage accepts an empty table and
processes texts of any length without truncation.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import exact, language, mixing, packing, plans, simhash
from kerbside.llm.steps import persist_result, passing_results, scratch
from kerbside.session import build_session

log = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Keep documents whose language ``model`` identifies. By default, train it on the labelled documents.

    A document is dropped if its text is null or contains no letters, or if no language scores at least 0.5.
    Its own label is ignored when filtering and may be null. If the model has no languages, log a warning,
    skip scoring and keep every document that contains a letter.
    """
    model = model or language.train_language_model(docs)
    if not model.languages:
        log.warning(
            "The documents have no language labels, so only those without a letter are dropped"
        )
        return docs.filter(language.has_letter())
    return language.filter_by_language(docs, model, min_score=0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id.

    Null text is treated as empty. Rows with a null id are dropped, and only one row per id is kept.
    """
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of SimHash fingerprints linked by a Hamming distance of at most 4.

    Texts with no words form one cluster. Rows with a null id are dropped, and only one row per id is kept.
    """
    return simhash.drop_near_copies(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times to match source weights that cycle through 5, 2 and 1.

    Upsampled rows are exact copies, including the id. The null source sorts last, and null text has no words.
    """
    return mixing.mix_sources(docs, plans.SOURCE_WEIGHTS, share=1.0, max_epochs=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into segments of 2048-token sequences. Null text counts as empty."""
    return packing.pack_documents(docs, sequence_length=2048, end_id=1)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared directory."""
    docs = plans.read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch(spark) as workspace:
        for _, stage in intermediate_stages:
            with passing_results(spark):
                previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.free(previous_docs)
        return persist_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
