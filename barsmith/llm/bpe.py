"""BPE encoding and decoding, with chunk deduplication so repeated passages are tokenized only once.

1. Content-defined chunking splits each document with a rolling hash, so a repeated passage produces the same
   chunks regardless of its position. Only the chunk digests are shuffled and counted.
2. Each repeated chunk is encoded once, and its token IDs are joined back to every document that contains it.
3. Each document is assembled from those IDs and the encoded text between them. Chunk boundaries can split words, so
   the text around each boundary is re-encoded in a window that expands until its tokens match on both sides.

The token IDs are identical to those the ``tokenizers`` library produces for the full text.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import (
    TextSlice,
    group_by_size,
    flat_map_slices,
    compress_bytes,
    map_rows,
    map_slices,
    decompress_bytes,
)
from barsmith.llm.documents import (
    deduplicate_by_doc_id,
    text_string,
    unique_column_name,
    with_struct_fields,
)
from barsmith.llm.hashing import code_points, rolling_hashes
from barsmith.llm.vocabulary import Vocabulary
from barsmith.sources.scratch import materialize, materialize_steps

_INITIAL_BOUNDARY_WINDOW = 8


@dataclass(frozen=True)
class Chunking:
    """Settings for content-defined chunking. None of them affects the resulting token IDs.

    A boundary follows every ``window`` characters whose hash is in the lowest ``1 / mean_length`` of the hash range.
    Chunks shorter than ``min_length`` are skipped because they are not worth deduplicating.
    """

    window: int = 16
    mean_length: int = 512
    min_length: int = 128

    def cut(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text_index, start, stop)`` for each chunk of at least ``min_length`` characters."""
        boundaries = [[0] for _ in texts]
        for group in group_by_size(
            (TextSlice(text_index, 0, text) for text_index, text in enumerate(texts)),
            self.window - 1,
        ):
            slice_offsets = np.cumsum(
                [0, *(len(text_slice.content) for text_slice in group)]
            )
            hashes = rolling_hashes(
                code_points("".join(text_slice.content for text_slice in group)),
                self.window,
            )
            window_starts = np.flatnonzero(
                hashes <= np.uint64((2**64 - 1) // self.mean_length)
            )
            slice_indices = np.searchsorted(slice_offsets, window_starts, "right") - 1
            for slice_index, stop in zip(
                slice_indices.tolist(),
                (window_starts + self.window - slice_offsets[slice_indices]).tolist(),
            ):
                source_index, start, content = group[slice_index]
                if stop <= len(content):
                    boundaries[source_index].append(start + stop)
        for text_index, text in enumerate(texts):
            for start, stop in pairwise([*boundaries[text_index], len(text)]):
                if stop - start >= max(self.min_length, 1):
                    yield text_index, start, stop


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, chunking: Chunking = Chunking()
) -> DataFrame:
    """Replace ``text`` with ``ids``, the token IDs of the full text, without adding special tokens.

    Null or empty text produces no tokens. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by
    ``doc_id``, and other columns pass through.
    """
    return _encode_documents(
        docs_df, vocabulary, chunking, "ids ARRAY<INT>", lambda ids: (ids,)
    )


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, chunking: Chunking = Chunking()
) -> DataFrame:
    """Encode and decode in one pass. Also add ``id_bytes``, the token IDs as little-endian 32-bit integers."""

    def build_output(ids: np.ndarray) -> tuple[np.ndarray, bytes, str]:
        return ids, ids.tobytes(), vocabulary.decode(ids.tolist())

    return _encode_documents(
        docs_df,
        vocabulary,
        chunking,
        "ids ARRAY<INT>, id_bytes BINARY, decoded STRING",
        build_output,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Null ``ids`` decode to an empty string."""
    return with_struct_fields(
        encoded_df,
        map_rows(lambda ids: (vocabulary.decode(ids or []),), "decoded STRING", "ids"),
    )


def find_repeated_chunks(
    docs_df: DataFrame, vocabulary: Vocabulary, chunking: Chunking
) -> DataFrame:
    """Return one row per document with repeated chunks, listed in ``chunks`` as sorted (start, stop, ids) structs."""

    def hash_chunks(doc_ids: list[int], texts: list[str]) -> Iterator[Iterator[tuple]]:
        rows = [
            (
                hashlib.blake2b(
                    texts[text_index][start:stop].encode(), digest_size=16
                ).digest(),
                doc_ids[text_index],
                start,
                stop,
            )
            for text_index, start, stop in chunking.cut(texts)
        ]
        if rows:
            yield zip(*rows)

    def encode_chunks(
        compressed_texts: list[bytes], chunks_per_doc: list[list[dict]]
    ) -> Iterator[Iterator[tuple]]:
        rows = [
            (chunk["digest"], vocabulary.encode(text[chunk["start"] : chunk["stop"]]))
            for text, chunks in zip(
                map(bytes.decode, decompress_bytes(compressed_texts)), chunks_per_doc
            )
            for chunk in chunks
        ]
        yield zip(*rows)

    texts_df = docs_df.select("doc_id", "text")
    occurrences_df = materialize(
        flat_map_slices(
            texts_df, hash_chunks, "digest BINARY, doc_id BIGINT, start INT, stop INT"
        ),
        "chunks",
    )
    first_occurrences_df = (
        occurrences_df.groupBy("digest")
        .agg(
            F.count("*").alias("count"),
            F.min(F.struct("doc_id", "start", "stop")).alias("first"),
        )
        .filter("count > 1")
        .groupBy("first.doc_id")
        .agg(
            F.collect_list(F.struct("digest", "first.start", "first.stop")).alias(
                "wanted"
            )
        )
    )
    source_docs_df = (
        _with_compressed_text(texts_df)
        .join(first_occurrences_df, "doc_id")
        .select("text", "wanted")
    )
    encoded_chunks_df = materialize(
        flat_map_slices(source_docs_df, encode_chunks, "digest BINARY, ids BINARY"),
        "shared-chunks",
    )
    # The right side has one row per digest, so AQE can split a hot key's skewed partition across tasks.
    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "stop", "ids")))
    return (
        occurrences_df.join(encoded_chunks_df, "digest")
        .groupBy("doc_id")
        .agg(sorted_chunks.alias("chunks"))
    )


def _encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunking: Chunking,
    schema: str,
    build_output: Callable[[np.ndarray], tuple],
) -> DataFrame:
    """Tokenize each document and replace ``text`` with the columns ``build_output`` derives from its token IDs."""
    docs_df = deduplicate_by_doc_id(docs_df).withColumn("text", text_string())
    chunks_col = unique_column_name(docs_df, "_reused")
    chunks_df = materialize_steps(
        docs_df.sparkSession,
        "reused-chunks",
        lambda: find_repeated_chunks(docs_df, vocabulary, chunking),
    )

    def encode_texts(
        compressed_texts: list[bytes], chunks_per_doc: list[list[dict] | None]
    ) -> Iterator[tuple]:
        for text_bytes, chunks in zip(
            decompress_bytes(compressed_texts), chunks_per_doc
        ):
            yield build_output(
                np.frombuffer(
                    _assemble_token_ids(vocabulary, text_bytes.decode(), chunks or []),
                    "<i4",
                )
            )

    joined_df = _with_compressed_text(docs_df).join(
        chunks_df.toDF("doc_id", chunks_col), "doc_id", "left"
    )
    return with_struct_fields(
        joined_df, map_slices(encode_texts, schema, "text", chunks_col)
    ).drop("text", chunks_col)


def _with_compressed_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumn("text", compress_bytes(F.col("text").cast("binary")))


def _assemble_token_ids(
    vocabulary: Vocabulary, text: str, chunks: list[dict]
) -> bytearray:
    ids_by_start = {chunk["start"]: chunk["ids"] for chunk in chunks}
    boundaries = sorted(
        {0, len(text), *ids_by_start, *(chunk["stop"] for chunk in chunks)}
    )
    buffer, offset = bytearray(), 0
    for start, stop in pairwise(boundaries):
        # A span inside a single word has no guaranteed stable tokens, so defer encoding until the word ends.
        if stop < len(text) and vocabulary.last_word_end(text, start, stop) is None:
            continue
        ids = (
            ids_by_start[start]
            if start == offset and start in ids_by_start
            else vocabulary.encode(text[offset:stop])
        )
        _append_token_ids(vocabulary, text, buffer, offset, ids, stop)
        offset = stop
    return buffer


def _append_token_ids(
    vocabulary: Vocabulary,
    text: str,
    buffer: bytearray,
    boundary: int,
    ids: bytes,
    stop: int,
) -> None:
    """Merge ``ids`` into ``buffer`` in place, extending the encoding of ``text[:boundary]`` to ``text[:stop]``.

    The re-encoded window around the boundary must extend to a word end on both sides, since no token crosses one.
    Its two halves must also encode to exactly the tokens being replaced.
    """
    radius = _INITIAL_BOUNDARY_WINDOW
    while boundary > 0:
        window_start = (
            0
            if radius >= boundary
            else vocabulary.last_word_end(text, boundary - radius, boundary)
        )
        window_stop = (
            stop
            if boundary + radius >= stop
            else vocabulary.last_word_end(text, boundary, boundary + radius)
        )
        if window_start is not None and window_stop is not None:
            left_ids = vocabulary.encode(text[window_start:boundary])
            right_ids = vocabulary.encode(text[boundary:window_stop])
            if buffer.endswith(left_ids) and ids.startswith(right_ids):
                del buffer[len(buffer) - len(left_ids) :]
                ids = (
                    vocabulary.encode(text[window_start:window_stop])
                    + ids[len(right_ids) :]
                )
                break
        radius *= 2
    buffer += ids
