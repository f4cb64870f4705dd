"""Fill-in-the-middle (FIM) transform: move each text's middle to the end so a left-to-right model learns to infill.

The transform is vectorised per batch rather than slicing each text. All bytes in a span shift by the same offset, so
the cumulative sum of a difference array that is non-zero only at span starts gives the destination index of every
byte. A single scatter with those indices builds all outputs, and a single gather restores all texts. Based on
Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    contains,
    conv,
    lit,
    octet_length,
    sha2,
    substring,
    when,
)

from panelcast.llm.arrays import sizes_to_offsets, flatten_text_bytes, to_binary_array
from panelcast.llm.frames import (
    doc_id,
    map_chunks,
    rebatch_by_size,
    text_as_bytes,
    sanitize_text,
)

SPLIT_UNITS = ("line", "character")

_CHUNK_BYTES = 512 << 10
_RESULT_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


class Sentinels(NamedTuple):
    """The sentinel tokens that precede the prefix, middle and suffix of a text."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    fim_percent: int = 100,
    spm_percent: int = 50,
    seed: int = 7,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Split each full text at two boundaries of its ``n`` lines or characters, and reorder the spans into ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` for ``spm_percent`` of the transformed texts, or ``plain``.
    Split points and form are sampled from ``seed`` and ``doc_id`` alone, so results are deterministic and need no
    shuffle. ``prefix_chars`` and ``middle_chars`` count code points, and are null for plain texts.

    Null texts are treated as empty. Empty texts and texts containing a sentinel stay plain, and ``fim_percent`` of
    the rest are transformed. Equal split points give an empty middle. Each input row produces one output row, and
    rows with the same id, including null, get the same random values. A very long text needs about twenty times its
    size in memory. Other columns are ignored, and empty input gives empty output.
    """
    if unit not in SPLIT_UNITS:
        raise ValueError(f"unit must be one of {', '.join(SPLIT_UNITS)}, not {unit!r}")
    tokens = _validate_sentinels(sentinels)

    def transform(chunk: pa.RecordBatch) -> list:
        data, offsets = flatten_text_bytes(chunk["text"])
        is_plain, is_spm = _get_format_masks(chunk["form"])
        is_continuation_byte = data & 0xC0 == 0x80
        is_unit_start = (
            np.append(True, data == ord("\n"))
            if unit == "line"
            else np.append(~is_continuation_byte, True)
        )
        is_unit_start[offsets] = True
        unit_starts = np.flatnonzero(is_unit_start)
        first_units = np.searchsorted(unit_starts, offsets)[:, None]
        n_units = np.diff(first_units, axis=0)
        split_points = np.sort(
            np.column_stack([chunk["first_draw"], chunk["second_draw"]]) % (n_units + 1)
        )
        span_offsets = unit_starts[
            first_units[:-1]
            + np.column_stack(
                [
                    0 * n_units,
                    np.where(is_plain[:, None], n_units, split_points),
                    n_units,
                ]
            )
        ]

        target_offsets, output_offsets = _compute_output_offsets(
            np.diff(span_offsets), is_plain, is_spm, tokens
        )
        output = np.empty(output_offsets[-1], np.uint8)
        output[_places(np.diff(span_offsets), target_offsets)] = data
        for token, span_starts in zip(tokens, target_offsets[~is_plain].T):
            output[span_starts[:, None] + np.arange(-len(token), 0)] = np.frombuffer(
                token, np.uint8
            )
        char_counts = np.diff(
            span_offsets
            - np.searchsorted(np.flatnonzero(is_continuation_byte), span_offsets)
        )
        count_columns = [
            pa.array(char_counts[:, span], mask=is_plain) for span in (0, 1)
        ]
        return [
            chunk["doc_id"],
            n_units[:, 0],
            chunk["form"],
            *count_columns,
            to_binary_array(output, output_offsets),
        ]

    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    first_draw, second_draw, fim_draw, spm_draw = (
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    has_sentinel = reduce(or_, [contains("text", lit(token)) for token in tokens])
    skip_fim = (
        (octet_length("text") == 0) | has_sentinel | (fim_draw % 100 >= fim_percent)
    )
    form = (
        when(skip_fim, "plain")
        .when(spm_draw % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    input_df = docs.select(doc_id(), text_as_bytes()).withColumns(
        {"form": form, "first_draw": first_draw, "second_draw": second_draw}
    )
    output_df = map_chunks(
        input_df, transform, _RESULT_SCHEMA, chunk_bytes=_CHUNK_BYTES
    )
    return output_df.withColumn("output", col("output").cast("string"))


def restore_text(
    output_col: str = "output",
    form_col: str = "form",
    sentinels: Sentinels = Sentinels(),
) -> Column:
    """Invert :func:`fill_in_middle`, recovering the exact original text from the output and form columns.

    A null output is treated as empty. The result is null if the form is unknown or the sentinels do not match it.
    """
    tokens = _validate_sentinels(sentinels)

    def restore_chunk(chunk: pa.RecordBatch) -> pa.Array:
        data, offsets = flatten_text_bytes(chunk["output"])
        (is_plain, is_spm), lengths = _get_format_masks(chunk["form"]), np.diff(offsets)
        prefix_pos, middle_pos, suffix_pos = (
            pc.find_substring(chunk["output"], token).to_numpy() for token in tokens
        )
        starts = np.column_stack([prefix_pos, middle_pos, suffix_pos]) + [
            len(token) for token in tokens
        ]
        stops = np.column_stack(
            [
                np.where(is_spm, middle_pos, suffix_pos),
                lengths,
                np.where(is_spm, prefix_pos, middle_pos),
            ]
        )
        is_valid_fim = (
            ~is_plain
            & (np.where(is_spm, suffix_pos, prefix_pos) == 0)
            & (starts <= stops).all(axis=1)
        )
        sizes = np.where(
            is_valid_fim[:, None], stops - starts, np.outer(lengths, [1, 0, 0])
        )
        source_offsets = offsets[:-1, None] + starts * is_valid_fim[:, None]
        texts = to_binary_array(
            data[_places(sizes, source_offsets)], sizes_to_offsets(sizes.sum(axis=1))
        )
        return pc.if_else(is_valid_fim | is_plain, texts, None)

    @arrow_udf("binary")
    def restore_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            chunks = rebatch_by_size(
                [pa.record_batch({"output": outputs, "form": forms})],
                "output",
                _CHUNK_BYTES,
            )
            yield pa.concat_arrays(map(restore_chunk, chunks))

    texts = restore_batches(text_as_bytes(output_col), sanitize_text(form_col))
    return when(col(form_col).isin("plain", "psm", "spm"), texts.cast("string"))


def _validate_sentinels(sentinels: Sentinels) -> list[bytes]:
    """Encode the sentinels, rejecting any that overlap, since adjacent text could then complete a false match."""
    tokens = [sentinel.encode() for sentinel in sentinels]
    for (i, token), (j, other) in product(enumerate(tokens), repeat=2):
        if (
            i != j
            and token in other
            or any(other.startswith(token[start:]) for start in range(1, len(token)))
        ):
            raise ValueError(
                f"Sentinels must not contain or overlap each other or themselves: {sentinels}"
            )
    return tokens


def _get_format_masks(forms: pa.Array) -> list[np.ndarray]:
    return [
        pc.equal(forms, name).to_numpy(zero_copy_only=False)
        for name in ("plain", "spm")
    ]


def _compute_output_offsets(
    sizes: np.ndarray, is_plain: np.ndarray, is_spm: np.ndarray, tokens: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output buffer offsets of each text's prefix, middle and suffix, and those of the outputs."""
    sentinel_sizes = np.outer(~is_plain, [len(token) for token in tokens])
    prefix_len, middle_len, suffix_len = (sizes + sentinel_sizes).T
    offsets = sizes_to_offsets(prefix_len + middle_len + suffix_len)
    return (
        offsets[:-1, None]
        + np.column_stack(
            [suffix_len * is_spm, prefix_len + suffix_len, prefix_len * ~is_spm]
        )
        + sentinel_sizes,
        offsets,
    )


def _places(sizes: np.ndarray, target_offsets: np.ndarray) -> np.ndarray:
    """Return each byte's destination index when consecutive spans of the given ``sizes`` move to ``target_offsets``."""
    starts = sizes_to_offsets(sizes.ravel())
    differences = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(
        differences,
        starts[:-1],
        np.diff(target_offsets.ravel() - starts[:-1], prepend=0),
    )
    indices = np.cumsum(differences[:-1], out=differences[:-1])
    indices += np.arange(len(indices))
    return indices
