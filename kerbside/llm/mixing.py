"""Weighted mixing of data sources, with a cap on how often each document is repeated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.sql import identifier
from kerbside.llm.steps import persist_result, scratch, unique_column_name
from kerbside.llm.texts import WORD_PATTERN
from kerbside.operators.joins import join_lookup, join_null_safe
from kerbside.sources.workspace import Workspace

WeightFn = Callable[[DataFrame], DataFrame]

# Documents are bucketed into 2 ** 12 bands by sampling hash (``draw``), so only one band per source needs sorting.
_BAND_SHIFT = 64 - 12


def weights_by_name(weights: dict[str | None, float], default: float = 0.0) -> WeightFn:
    """Return a function that assigns weights by source name, using ``default`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = sources.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()],
            "source string, weight double",
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": default}
        )

    return add_weights


def round_robin_weights(*weights: float) -> WeightFn:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_idx = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        ) % len(weights)
        return sources.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFn,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    A budget of ``share`` times the corpus word count is allocated to the sources by weight. Each
    source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by
    weight until no source exceeds its cap. If all sources are capped, the mix is smaller than
    requested. Sources without a positive weight get no allocation.

    Every document in a source is included once per full epoch. For the remaining fractional epoch,
    documents are sampled in a seeded random order for as long as that moves the source closer to its
    target, so the error is at most half a document. The sample is independent of partitioning.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` for
    each row. Null text has size 0, and a null source is treated as its own source. Rows with a null id
    and duplicate rows count like any other; rows with the same id and text get the same number of copies.
    Long texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    with scratch(docs.sparkSession) as workspace:
        doc_sizes = workspace.store(_get_document_sizes(docs, seed))
        planned = join_lookup(
            doc_sizes,
            _plan_sources(doc_sizes, weight_fn, share, max_epochs, workspace),
            ["source"],
        )
        copies = _num_copies(F.col("draw"), F.col("epochs"), F.col("last_draw")).alias(
            "copies"
        )
        return persist_result(
            planned.select("doc_id", "source", "size", "source_size", "target", copies)
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFn,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by the number of copies that ``plan_mix`` assigns it, preserving all columns."""
    with scratch(docs.sparkSession) as workspace:
        doc_sizes = workspace.store(_get_document_sizes(docs, seed))
        plan = _plan_sources(doc_sizes, weight_fn, share, max_epochs, workspace)
        plan = persist_result(plan.select("source", "epochs", "last_draw"))
    row_col = unique_column_name(docs, "row")
    rows = docs.select(
        F.struct("*").alias(row_col),
        F.col("source").cast("string"),
        _draw(seed).alias("draw"),
    )
    copies = _num_copies(F.col("draw"), F.col("epochs"), F.col("last_draw"))
    repeated = join_lookup(rows, plan, ["source"]).select(
        row_col, F.explode(F.array_repeat(F.lit(0), copies))
    )
    return repeated.select(
        *(F.col(f"{row_col}.{identifier(name)}") for name in docs.columns)
    )


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _num_copies(sample_hash: Column, epochs: Column, hash_cutoff: Column) -> Column:
    return epochs + F.coalesce(sample_hash <= hash_cutoff, F.lit(False)).cast("int")


def _get_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    return docs.select(
        "doc_id",
        F.col("source").cast("string"),
        word_count.alias("size"),
        _draw(seed).alias("draw"),
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: scale up weights until uncapped sources absorb the excess."""
    size = F.col("source_size")
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = size.cast("double") * max_epochs
    scale, num_capped = 0.0, None
    while True:
        exceeds_cap = weight * scale > cap
        totals = sources.agg(
            F.count_if(exceeds_cap).alias("clamped"),
            (F.sum(size) * share - F.sum(F.when(exceeds_cap, cap).otherwise(0))).alias(
                "rest"
            ),
            F.sum(F.when(~exceeds_cap, weight)).alias("weight"),
        ).first()
        if totals.clamped == num_capped or not totals.weight:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = max(scale, totals.rest / totals.weight)
        num_capped = totals.clamped


def _plan_sources(
    doc_sizes: DataFrame,
    weight_fn: WeightFn,
    share: float,
    max_epochs: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each source's target, full ``epochs``, and inclusive hash cutoff (``last_draw``) for an extra copy."""
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    banded = doc_sizes.withColumn("band", F.shiftright("draw", _BAND_SHIFT))
    bands = workspace.store(
        banded.groupBy("source", "band").agg(F.sum("size").alias("words"))
    )
    sources = workspace.store(
        weight_fn(bands.groupBy("source").agg(F.sum("words").alias("source_size")))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    sources = _allocate_targets(sources, share, max_epochs).select(
        "source", "source_size", "target", epochs.alias("epochs")
    )

    remainders = sources.select(
        "source", F.expr("target - epochs * source_size").alias("rest")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("band")
    ) - F.col("words")
    cutoff_bands = workspace.store(
        join_null_safe(
            bands.withColumn("before", preceding_words), remainders, ["source"], "inner"
        )
        .filter("before < rest AND rest <= before + words")
        .select("source", "band", F.expr("rest - before").alias("rest"))
    )
    candidates = join_lookup(banded, cutoff_bands, ["source", "band"], "inner")
    candidates = candidates.groupBy("source", "band", "rest", "draw").agg(
        F.sum("size").alias("words")
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("source").orderBy("draw"))
        - F.col("words") / 2
    )
    max_sampled_hash = F.max(F.when(F.col("middle") < F.col("rest"), F.col("draw")))
    previous_band_end = F.try_subtract(
        F.shiftleft(F.min("band"), _BAND_SHIFT), F.lit(1)
    )
    cutoffs = candidates.withColumn("middle", midpoint).groupBy("source")
    cutoffs = cutoffs.agg(
        F.coalesce(max_sampled_hash, previous_band_end).alias("last_draw")
    )
    return workspace.store(join_null_safe(sources, cutoffs, ["source"], "left"))
