"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill text.

Each text is split at two points and its middle is moved to the end, following Bavarian et al., "Efficient
Training of Language Models to Fill in the Middle". Split points are sampled in units such as code points,
but texts are stored as bytes. Each batch's unit boundaries are therefore indexed in a ``RoaringSet``: rank
counts a text's units and select maps a split point to its byte offset. No text is decoded or shuffled.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.predicates import any_of
from kerbside.llm.arrays import column, split_batches_by_bytes
from kerbside.llm.roaring import RoaringSet
from kerbside.llm.steps import ship_package, unique_column_name
from kerbside.llm.texts import Bytes, is_whitespace

PLAIN_FORMAT = "plain"
# Segment order for each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

# Flag the bytes that start a unit; a text's first byte always does. Words include trailing whitespace.
UNIT_BOUNDARY_DETECTORS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "code_point": lambda data: data & 0xC0 != 0x80,
    "word": lambda data: ~is_whitespace(data) & is_whitespace(np.roll(data, 1)),
    "line": lambda data: np.roll(data, 1) == ord("\n"),
}

_BATCH_BYTES = 1 << 22
_SPLIT_FIELDS = (
    "n_units",
    "prefix_units",
    "middle_units",
    "prefix_bytes",
    "middle_bytes",
)


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each segment. They must not overlap, or a split could form one by accident."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(tokens, repeat=2)
            for i in range(1, len(a))
        )
        if is_nested or has_overlap:
            raise ValueError(
                f"sentinels must not contain or overlap each other: {tokens}"
            )


def apply_fim(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    unit: str = "code_point",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to ``percent`` of the texts, using suffix-first (SPM) order for ``spm_percent`` of those.

    Adds ``n_units``, ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_units`` and ``middle_units``
    (null if plain) and the ``output`` text, which ``invert_fim`` converts back to the original. Split points
    and format are sampled deterministically from the SHA-256 of ``seed:doc_id``. Equal split points give an
    empty middle. Texts that are empty or contain a sentinel stay plain.

    Null texts are treated as empty, and a null id is hashed as ``seed:``. Rows are transformed independently,
    so duplicates are preserved and empty input gives empty output. Texts are never truncated and need a few
    bytes of memory per input byte. Existing columns with the output names are overwritten; others are kept.
    """
    if unit not in UNIT_BOUNDARY_DETECTORS:
        raise ValueError(
            f"the unit must be one of {list(UNIT_BOUNDARY_DETECTORS)}, not {unit!r}"
        )
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("percentages must be from 0 to 100")
    ship_package(docs.sparkSession)

    @F.arrow_udf(", ".join(f"{name} long" for name in _SPLIT_FIELDS))
    def find_splits(
        texts: pa.Array, first_rand: pa.Array, second_rand: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "first": first_rand, "second": second_rand}
        )
        return pa.concat_arrays(
            [
                _find_split_points(chunk, unit)
                for chunk in split_batches_by_bytes([batch], "text", _BATCH_BYTES)
            ]
        )

    text = F.coalesce("text", F.lit(""))
    temp_col = unique_column_name(docs, "cuts")
    first_rand, second_rand, fim_rand, spm_rand = _seeded_random_columns(seed)
    has_sentinel = any_of(text.contains(token) for token in astuple(sentinels))
    is_plain = (text == "") | has_sentinel | (fim_rand % 100 >= percent)
    fim_format = (
        F.when(is_plain, PLAIN_FORMAT)
        .when(spm_rand % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    docs = docs.withColumns(
        {
            temp_col: find_splits.asNondeterministic()(
                text.cast("binary"), first_rand, second_rand
            ),
            "form": fim_format,
        }
    )

    splits = F.col(temp_col)
    is_fim = F.col("form") != PLAIN_FORMAT
    return docs.withColumns(
        {
            "n_units": splits["n_units"],
            "prefix_units": F.when(is_fim, splits["prefix_units"]),
            "middle_units": F.when(is_fim, splits["middle_units"]),
            "output": _format_fim_text(text, F.col("form"), splits, sentinels),
        }
    ).drop(temp_col)


def invert_fim(
    output: Column, fim_format: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Recover the exact original text from ``apply_fim`` output. Returns null for a null or unknown format."""
    text = F.when(fim_format == PLAIN_FORMAT, output)
    for name, order in FIM_FORMATS.items():
        tokens = [getattr(sentinels, segment) for segment in order]
        tails = [F.substring_index(output, token, -1) for token in tokens]
        segments = dict(
            zip(
                order,
                [
                    F.substring_index(tail, end, 1)
                    for tail, end in zip(tails, tokens[1:])
                ]
                + tails[-1:],
            )
        )
        text = text.when(
            fim_format == name,
            F.concat(segments["prefix"], segments["middle"], segments["suffix"]),
        )
    return text


def _seeded_random_columns(seed: int) -> list[Column]:
    """Derive four pseudorandom unsigned 32-bit integers from the seed and ``doc_id``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]


def _find_split_points(batch: pa.RecordBatch, unit: str) -> pa.StructArray:
    """Compute ``_SPLIT_FIELDS`` from each ``text`` and two random values. A text ends at the next one's first boundary."""
    texts = Bytes.of(batch["text"])
    mask = np.append(UNIT_BOUNDARY_DETECTORS[unit](texts.data), True)
    mask[texts.bounds] = True
    boundaries = RoaringSet.of(mask)
    ranks = boundaries.rank(texts.bounds)
    num_units = np.diff(ranks)
    splits = np.sort(
        [
            column(batch, "first") % (num_units + 1),
            column(batch, "second") % (num_units + 1),
        ],
        axis=0,
    )
    offsets = (
        boundaries.select((ranks[:-1] + splits).ravel()).reshape(splits.shape)
        - texts.bounds[:-1]
    )
    return pa.StructArray.from_arrays(
        [
            num_units,
            splits[0],
            splits[1] - splits[0],
            offsets[0],
            offsets[1] - offsets[0],
        ],
        _SPLIT_FIELDS,
    )


def _format_fim_text(
    text: Column, fim_format: Column, splits: Column, sentinels: Sentinels
) -> Column:
    content = text.cast("binary")
    prefix_bytes = splits["prefix_bytes"]
    middle_bytes = splits["middle_bytes"]
    segments = {
        "prefix": F.substr(content, F.lit(1), prefix_bytes),
        "middle": F.substr(content, prefix_bytes + 1, middle_bytes),
        "suffix": F.substr(content, prefix_bytes + middle_bytes + 1),
    }
    output = F.when(fim_format == PLAIN_FORMAT, text)
    for name, order in FIM_FORMATS.items():
        tagged = [
            F.concat(
                F.lit(getattr(sentinels, segment)), segments[segment].cast("string")
            )
            for segment in order
        ]
        output = output.when(fim_format == name, F.concat(*tagged))
    return output
