"""SentencePiece encoding and decoding of a text column using finite-state transducers.

No shuffle is needed. Each task splits its texts at boundaries that no piece can cross, composes
the transducer cascade once per distinct segment, and reassembles the token ids per document.
"""

import os
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yardbook.llm.arrays import is_run_start
from yardbook.llm.tables import read_documents
from yardbook.llm.tasks import Columns, to_list_array, with_computed_columns
from yardbook.llm.transducers import (
    SPACE_MARK,
    Lexicon,
    MergeOrderAcceptor,
    Normaliser,
    PieceType,
    parse_model,
    shortest_paths,
)
from yardbook.llm.words import as_binary, as_bytes
from yardbook.llm.zip_directory import resolve_file_system

DEFAULT_MODEL = "piece_bpe_32k.model"

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    return encode(read_documents(spark, data_dir).select("doc_id", "text")).drop("text")


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full ``text``, without control tokens.

    Also adds ``round_trips``, which is true if decoding the ids restores the text. It is false
    when the model remaps characters, collapses whitespace or falls back to the unknown token, and
    for U+2581, which SentencePiece treats as a space.
    Existing columns with these names are replaced. A null text is treated as empty and has no
    tokens. Rows are encoded independently, so duplicates are preserved and empty input yields
    empty output.

    ``model_file`` is a BPE or unigram model. It defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.
    """
    schema = "token_ids array<int>, n_tokens bigint, round_trips boolean"
    encode_batch = partial(_encode, _read_model(model_file))
    return with_computed_columns(
        docs, [col("text").cast("string")], schema, encode_batch
    )


def decode(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode ``token_ids``, adding or replacing the ``text`` column.

    A null list decodes to an empty string, and control tokens produce no output. Null and
    out-of-vocabulary ids decode as the unknown token, and each invalid UTF-8 byte as U+FFFD.
    """
    decode_batch = partial(_decode, _read_model(model_file))
    return with_computed_columns(
        df, [col("token_ids").cast("array<bigint>")], "text string", decode_batch
    )


def _read_model(model_file: str | None) -> bytes:
    if model_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give a model_file, or set TOKENIZER_DIR.")
        model_file = f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    fs, path = resolve_file_system(model_file)
    with fs.open_input_file(path) as source:
        model_bytes = source.read()
    parse_model(model_bytes)
    return model_bytes


def _encode(model: bytes, texts: pa.Array) -> Columns:
    codec = _get_cached_codec(model)
    ids = codec.encode(texts)
    return {
        "token_ids": ids,
        "n_tokens": pc.list_value_length(ids),
        "round_trips": pc.equal(
            codec.decode(ids), texts.cast(pa.large_string()).fill_null("")
        ),
    }


def _decode(model: bytes, ids: pa.Array) -> Columns:
    return {"text": _get_cached_codec(model).decode(ids)}


class _Codec:
    """Encodes and decodes Arrow arrays using the transducer cascade and its inverse."""

    def __init__(self, model_bytes: bytes):
        model = parse_model(model_bytes)
        self._normaliser = Normaliser(model.normalizer_spec)
        self._lexicon = Lexicon(model)
        is_bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
        self._merge_order = MergeOrderAcceptor(model) if is_bpe else None
        denormaliser_charsmap = model.denormalizer_spec.precompiled_charsmap
        self._denormaliser = (
            Normaliser(model.denormalizer_spec) if denormaliser_charsmap else None
        )

        # Each piece has two decoded forms: one for the start of a text and one for anywhere else.
        spec = model.normalizer_spec
        inner_forms = []
        initial_forms = []
        self._unknown_id = model.trainer_spec.unk_id
        self._squeezes = spec.remove_extra_whitespaces
        dummy_prefix = b" " if spec.add_dummy_prefix or self._squeezes else b""
        for entry in model.pieces:
            if entry.type == PieceType.NORMAL:
                surface = entry.piece.replace(SPACE_MARK, " ").encode()
            elif entry.type == PieceType.BYTE:
                surface = bytes([int(entry.piece[1:-1], 16)])
            else:
                is_unknown = entry.type == PieceType.UNKNOWN
                surface = model.trainer_spec.unk_surface.encode() if is_unknown else b""
            inner_forms.append(surface)
            initial_forms.append(
                surface.removeprefix(
                    dummy_prefix if entry.type == PieceType.NORMAL else b""
                )
            )
        self._size = len(inner_forms)
        self._outputs = pa.array(inner_forms + initial_forms, pa.large_binary())
        self._leaves_start = np.array(
            list(map(bool, initial_forms if self._squeezes else inner_forms))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = as_binary(*self._normaliser.compose(*as_bytes(texts)))
        spaced = pc.replace_substring(
            normalised.view(pa.large_string()), SPACE_MARK, " "
        )
        data, bounds = as_bytes(
            pc.ascii_rtrim(spaced, " ") if self._squeezes else spaced
        )
        split_points = self._lexicon.cuts(data, bounds)
        segments = as_binary(data, split_points).dictionary_encode()
        distinct_segments = as_bytes(segments.dictionary)
        ids, id_bounds = shortest_paths(
            self._lexicon, self._merge_order, *distinct_segments
        )
        ids_by_segment = to_list_array(np.diff(id_bounds), ids).take(segments.indices)
        offsets = ids_by_segment.offsets.take(np.searchsorted(split_points, bounds))
        id_lists = pa.ListArray.from_arrays(offsets, ids_by_segment.values)
        return (
            id_lists
            if self._lexicon.spells_out
            else _collapse_token_runs(self._unknown_id, id_lists)
        )

    def decode(self, id_lists: pa.Array) -> pa.LargeStringArray:
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        text_indices = np.repeat(np.arange(len(id_lists)), counts)
        bounds = np.r_[0, np.cumsum(counts)]

        start_state_exits = np.flatnonzero(self._leaves_start[ids])
        start_state_exits = start_state_exits[
            is_run_start(text_indices[start_state_exits])
        ]
        last_initial_index = bounds[1:].copy()
        last_initial_index[text_indices[start_state_exits]] = start_state_exits
        is_initial = np.arange(len(ids)) <= last_initial_index[text_indices]

        data, offsets = as_bytes(self._outputs.take(ids + self._size * is_initial))
        # A token with empty output still separates the byte-fallback runs on either side of it.
        split_points = np.union1d(offsets[bounds], offsets[:-1][np.diff(offsets) == 0])
        data, run_starts = as_bytes(_decode_utf8(as_binary(data, split_points)))
        text_starts = run_starts[np.searchsorted(split_points, offsets[bounds])]
        if self._denormaliser:
            data, text_starts = self._denormaliser.compose(data, text_starts)
        return as_binary(data, text_starts).view(pa.large_string())


def _collapse_token_runs(token_id: int, id_lists: pa.ListArray) -> pa.ListArray:
    """Collapse consecutive occurrences of ``token_id`` in each list into one."""
    ids = id_lists.flatten().to_numpy()
    text_indices = id_lists.value_parent_indices().to_numpy()
    keep_mask = (ids != token_id) | is_run_start(ids) | is_run_start(text_indices)
    return to_list_array(
        np.bincount(text_indices[keep_mask], minlength=len(id_lists)), ids[keep_mask]
    )


def _decode_utf8(byte_runs: pa.LargeBinaryArray) -> pa.LargeStringArray:
    try:
        return byte_runs.cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (
            run.decode(errors="surrogateescape") for run in byte_runs.to_pylist()
        )
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
            pa.large_string(),
        )


@lru_cache(maxsize=1)
def _get_cached_codec(model: bytes) -> _Codec:
    """Compile the model once per worker and cache it for later tasks."""
    return _Codec(model)
