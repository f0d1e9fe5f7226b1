"""Five cheap, commonly chained quality filters, each evaluated as a boolean flag on every document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.steps import persist_result
from kerbside.llm.texts import WORD_PATTERN
from kerbside.operators.joins import join_null_safe

FILTERS = ("too_short", "repetitive", "shouting", "has_symbols", "is_copy")


def flag_documents(
    docs: DataFrame,
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capital_percent: int = 5,
    symbol_pattern: str = "[#$%&*|]",
) -> DataFrame:
    """Return ``doc_id``, ``source``, a failure flag for each filter in ``FILTERS``, and a ``rows`` count.

    The flags are ``too_short`` (fewer than ``min_words`` words), ``repetitive`` (under
    ``min_distinct_percent`` of the words are distinct), ``shouting`` (over ``max_capital_percent`` of the
    code points are A to Z), ``has_symbols`` (matches ``symbol_pattern``) and ``is_copy`` (a smaller id has
    the same text). Texts are scanned once and never truncated. Only their SHA-256 digests are shuffled.

    Null texts are treated as empty. Rows with the same id, source and text are collapsed into one and
    counted in ``rows``. Rows with a null id are excluded from duplicate detection. Other columns are
    ignored, and empty input gives empty output.
    """
    text = F.coalesce("text", F.lit(""))
    num_words = F.size("words").cast("long")
    docs = docs.select(F.col("doc_id").cast("long"), "source", text.alias("text"))
    docs = docs.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    num_distinct = F.size(F.array_distinct("words")).cast("long")
    num_capitals = F.regexp_count("text", F.lit("[A-Z]"))
    flagged = docs.select(
        "doc_id",
        "source",
        F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2("text", 256))).alias(
            "digest"
        ),
        (num_words < min_words).alias("too_short"),
        (100 * num_distinct < min_distinct_percent * num_words).alias("repetitive"),
        (
            100 * num_capitals.cast("long")
            > max_capital_percent * F.length("text").cast("long")
        ).alias("shouting"),
        F.col("text").rlike(symbol_pattern).alias("has_symbols"),
    )
    flagged = persist_result(
        flagged.groupBy(*flagged.columns).agg(F.count("*").alias("rows"))
    )
    # Include the id in the join key so a heavily duplicated text does not cause skew.
    originals = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(False).alias("is_copy")
    )
    flagged = join_null_safe(flagged, originals, ["digest", "doc_id"], "left").fillna(
        {"is_copy": True}
    )
    return flagged.select("doc_id", "source", *FILTERS, "rows")
