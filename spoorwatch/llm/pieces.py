"""SentencePiece encoding and decoding, with token offsets into the original text."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from spoorwatch.llm import arrays
from spoorwatch.llm.arrays import StringArray
from spoorwatch.llm.normalizer import SPACE_SYMBOL, CharacterMap, Normalizer
from spoorwatch.llm.tables import ROW_COLUMN, pack_row, unpack_row

DEFAULT_MODEL = "piece_bpe_32k.model"

_BATCH_BYTES = 1 << 19

# Protobuf field numbers in ModelProto, TrainerSpec and NormalizerSpec, respectively.
_TRAINER, _NORMALIZER, _DENORMALIZER = 2, 3, 5
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _LEADING_SPACE, _REMOVE_EXTRA_SPACES, _MARK_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2
# Appending this to a serialized model clears its character map and disables both whitespace rules.
_NO_NORMALIZATION = bytes(
    [_NORMALIZER << 3 | 2, 6]
    + [_CHARACTER_MAP << 3 | 2, 0, _LEADING_SPACE << 3, 0, _REMOVE_EXTRA_SPACES << 3, 0]
)


def encode(
    docs: DataFrame, model_path: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Encode the `text` column into the same ids as the sentencepiece library, without a shuffle.

    Normalization tracks the source offset of every byte (see `normalizer`), so each token maps to a
    span of the original UTF-8 bytes. Spans are contiguous. When one character or rule produces
    several tokens, the last token gets the span and the others get empty spans.

    Texts are never truncated. Null is treated as empty and produces no tokens, and invalid UTF-8 is
    first replaced with U+FFFD. No BOS or EOS ids are added. Each input row, including duplicates,
    produces one output row.

    Args:
        model_path: a BPE model with byte fallback; defaults to DEFAULT_MODEL in $TOKENIZER_DIR.
        round_trip: whether to also decode the ids in the same pass.

    Returns:
        All input columns except `text`, followed by the arrays `ids`, `starts` and `ends`, plus the
        `decoded` text if `round_trip` is set. These replace any input columns with the same name.
    """

    def encode_batch(
        model: PieceModel, batch: pa.RecordBatch
    ) -> Iterator[list[pa.Array]]:
        for chunk in arrays.split_batches([batch], "text", _BATCH_BYTES):
            ids, starts, ends = model.encode(StringArray.of(chunk["text"]))
            yield [chunk[ROW_COLUMN], ids, starts, ends] + (
                [model.decode(ids)] if round_trip else []
            )

    packed_df = docs.select(
        pack_row(docs, ["text"]), F.make_valid_utf8("text").alias("text")
    )
    result_ddl = (
        "ids array<int>, starts array<int>, ends array<int>"
        + ", decoded string" * round_trip
    )
    return _apply_model(packed_df, model_path, encode_batch, result_ddl)


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Replace the `ids` column with the decoded `text`, matching the sentencepiece library.

    A null array is treated as empty and null ids are skipped. Out-of-vocabulary ids map to the
    unknown token.
    """

    def decode_batch(
        model: PieceModel, batch: pa.RecordBatch
    ) -> Iterator[list[pa.Array]]:
        sizes = pc.list_value_length(batch["ids"]).to_numpy()
        for row_slice in arrays.split_by_size(sizes, _BATCH_BYTES // 4):
            yield [batch[ROW_COLUMN][row_slice], model.decode(batch["ids"][row_slice])]

    ids = F.coalesce(F.array_compact("ids"), F.array()).alias("ids")
    packed_df = encoded_df.select(pack_row(encoded_df, ["ids"]), ids)
    return _apply_model(packed_df, model_path, decode_batch, "text string")


class PieceModel:
    """A task-local SentencePiece model that processes texts in batches.

    A token cannot span a byte pair that appears in no vocabulary entry. Texts are split at all such
    boundaries into roughly word-sized segments, and the library runs BPE once per distinct segment.
    """

    def __init__(self, model_proto: bytes) -> None:
        model_fields = _fields(model_proto)
        trainer_spec = _fields(model_fields.get(_TRAINER, b""))
        normalizer_spec = _fields(model_fields.get(_NORMALIZER, b""))
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        if (
            trainer_spec.get(_MODEL_TYPE) != _BPE_MODEL_TYPE
            or not trainer_spec.get(_BYTE_FALLBACK)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or not normalizer_spec.get(_MARK_SPACES, True)
            or _fields(model_fields.get(_DENORMALIZER, b"")).get(_CHARACTER_MAP)
        ):
            raise ValueError(
                "needs a BPE model with byte fallback and space marks before words"
            )
        self._merger = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZATION
        )
        self._normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            adds_leading_space=bool(normalizer_spec.get(_LEADING_SPACE, True)),
            removes_extra_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
        )

        ids = list(range(len(processor)))
        self._is_byte = np.array(processor.is_byte(ids))
        self._is_special = np.logical_or(
            processor.is_control(ids), processor.is_unknown(ids)
        )
        surfaces = [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_SYMBOL, " ").encode()
            )
            for piece, is_byte in zip(processor.id_to_piece(ids), self._is_byte)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        pieces = StringArray.of(self._surfaces)
        self._widths = pieces.lengths
        self._separates = np.arange(1 << 16) & 0xC0 != 0x80
        self._separates[
            np.delete(_encode_byte_pairs(pieces.data), pieces.offsets[1:-1] - 1)
        ] = False

    def encode(self, texts: StringArray) -> list[pa.Array]:
        """Return each text's token ids and their start and end byte offsets."""
        normalized, source_offsets, text_ends = self._normalizer.apply(texts)
        ids = self._merged(normalized)
        byte_offsets = arrays.lengths_to_offsets(self._widths[ids])
        offsets = np.searchsorted(byte_offsets, normalized.offsets)
        counts = np.diff(offsets)

        starts = source_offsets[byte_offsets[:-1]]
        ends = np.roll(starts, -1)
        ends[offsets[1:][counts > 0] - 1] = text_ends[counts > 0]
        text_starts = np.repeat(texts.offsets[:-1].astype(np.int32), counts)
        return [
            arrays.lists(offsets, x)
            for x in (ids, starts - text_starts, ends - text_starts)
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into text."""
        offsets = arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._widths)), ids, self._library.unk_id()
        )
        data, byte_offsets = StringArray.of(self._surfaces.take(ids))
        texts = [
            self._text(
                ids[start:end], data[byte_offsets[start] : byte_offsets[end]].tobytes()
            )
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(texts, pa.string())

    def _merged(self, texts: StringArray) -> np.ndarray:
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._separates[_encode_byte_pairs(texts.data)]
        is_boundary[texts.offsets] = True
        segment_idx, segments = StringArray(
            texts.data, np.flatnonzero(is_boundary)
        ).distinct()
        words = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        id_lists = self._merger.encode(words, num_threads=1) if words else []
        counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32, counts.sum())
        return ids[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(counts)[segment_idx], counts[segment_idx]
            )
        ]

    def _text(self, ids: np.ndarray, token_bytes: bytes) -> str:
        """Decode concatenated token bytes, falling back to the library for edge cases."""
        normalizer = self._normalizer
        if not self._is_special[ids].any() and not token_bytes.startswith(b"  "):
            strip_leading_space = (
                normalizer.adds_leading_space or normalizer.removes_extra_spaces
            )
            text = token_bytes.decode(errors="replace")
            if "�" not in text:
                return text.removeprefix(
                    " " * (strip_leading_space and not self._is_byte[ids[:1]].any())
                )
        return self._library.decode(ids.tolist())


def _apply_model(
    df: DataFrame,
    model_path: str | None,
    batch_fn: Callable[[PieceModel, pa.RecordBatch], Iterator[list[pa.Array]]],
    result_ddl: str,
) -> DataFrame:
    model_proto = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    # Reject an unsupported model on the driver rather than failing in every task.
    PieceModel(model_proto)
    schema = StructType([df.schema[ROW_COLUMN], *StructType.fromDDL(result_ddl)])
    column_names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_proto)
        for batch in batches:
            for columns in batch_fn(model, batch):
                yield pa.record_batch(columns, column_names)

    return unpack_row(df.mapInArrow(process_partition, schema), *column_names[1:])


def _encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message and return the last value of each field, keyed by field number."""
    fields, pos = {}, 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field] = read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            fields[field], pos = message[pos : pos + size], pos + size
    return fields
