"""Byte-level BPE encoding with a streaming transducer, and incremental decoding.

Normalization and pre-tokenization are delegated to the components configured in the tokenizer file,
so Unicode edge cases match the tokenizers library. This module implements merging and decoding.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from triagekit.llm.batches import iter_text_bytes, cache_per_worker
from triagekit.llm.tokens import (
    Encoder,
    build_encoder,
    map_token_ids,
    build_latin_fast_path,
    pack_ids,
    token_ids,
)
from triagekit.llm.transducer import MergeTransducer
from triagekit.session import set_default_arrow_batch_size

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_CACHED_PIECES, _LONGEST_CACHED_PIECE = 2**16, 32
_DECODE_BATCH_SIZE = 2**14


def bpe_encode(
    spark: SparkSession, text: Column | str, path: str | Path, packed: bool = False
) -> Column:
    """Encode a text column to token ids using the tokenizer file at ``path``.

    The ids match the tokenizers library's output for the full text, with no special tokens added.
    Returns an array or, if ``packed`` is set, one binary value of little-endian 32-bit integers. Null
    or empty text yields no ids. Rows are encoded independently, so no shuffle is needed.
    """
    return token_ids(text, load_streaming_encoder(spark, path), packed)


def bpe_decode(
    spark: SparkSession,
    ids: Column | str,
    path: str | Path,
    as_text: bool | None = None,
) -> Column:
    """Decode a column of token id arrays or packed ids to text. See :class:`TokenByteTable` for ``as_text``.

    Null or empty input yields an empty string. Null and out-of-vocabulary ids are skipped.
    """
    decode_packed = _make_packed_decoder(spark, path, as_text)

    def decode(batch: pa.Array) -> pa.Array:
        if pa.types.is_list(batch.type):
            batch = pack_ids(
                pa.ListArray.from_arrays(batch.offsets, batch.values.fill_null(-1))
            )
        return decode_packed(batch)

    return arrow_udf(decode, "string")(ids)


def bpe_encode_and_decode(
    spark: SparkSession, text: Column | str, path: str | Path
) -> Column:
    """Return a struct of the packed ``ids`` and their decoded ``text``, i.e. the input as a model sees it.

    Both steps run in one Python worker, whereas :func:`bpe_encode` plus :func:`bpe_decode` would use two.
    """
    decode_packed = _make_packed_decoder(spark, path, None)

    def pack_and_decode(ids: pa.ListArray) -> pa.Array:
        packed = pack_ids(ids)
        return pa.StructArray.from_arrays(
            [packed, decode_packed(packed)], ["ids", "text"]
        )

    return map_token_ids(
        text,
        load_streaming_encoder(spark, path),
        pack_and_decode,
        "ids binary, text string",
    )


def load_streaming_encoder(spark: SparkSession, path: str | Path) -> Encoder:
    """Load an encoder that applies BPE merges with the streaming transducer."""
    return build_encoder(
        spark, path, lambda tokenizer_json: StreamingEncoder(tokenizer_json).encode_all
    )


class StreamingEncoder:
    """Byte-level BPE encoder. Raises ValueError for unsupported tokenizer features that would change the ids."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._single_piece = build_latin_fast_path(tokenizer)
        unsupported_flags = [
            "lstrip",
            "rstrip",
            "single_word",
            *(["normalized"] if self._normalizer else []),
        ]
        if (
            model["type"] != "BPE"
            or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(token[flag] for token in added_tokens for flag in unsupported_flags)
        ):
            raise ValueError(
                "only plain byte-level BPE with plain added tokens can be streamed"
            )
        vocab = model["vocab"]
        eow_suffix = model.get("end_of_word_suffix") or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.transducer = MergeTransducer(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        )
        self._inner = {char: vocab[char] for char in _CHAR_TO_BYTE}
        self._final = {char: vocab[char + eow_suffix] for char in _CHAR_TO_BYTE}
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._cached_piece = lru_cache(_CACHED_PIECES)(
            lambda piece: tuple(self._stream_piece(piece))
        )

    def encode(self, text: str) -> Iterator[int]:
        piece = self._single_piece(text)
        return self._stream_piece(piece) if piece else self._stream_text(text)

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return [list(self.encode(text)) for text in texts]

    def _stream_text(self, text: str) -> Iterator[int]:
        for index, segment in enumerate(self._added_pattern.split(text)):
            if index % 2:
                yield self._added[segment]
                continue
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            for piece, _ in self._splitter.pre_tokenize_str(normalized):
                yield from (
                    self._cached_piece
                    if len(piece) <= _LONGEST_CACHED_PIECE
                    else self._stream_piece
                )(piece)

    def _stream_piece(self, piece: str) -> Iterator[int]:
        prefix_ids = map(self._inner.__getitem__, islice(piece, len(piece) - 1))
        return self.transducer.tokens(chain(prefix_ids, [self._final[piece[-1]]]))


class TokenByteTable:
    """Lookup table from token id to decoded bytes.

    If ``as_text`` is true, each id maps to the bytes its token represents, and the end-of-word suffix
    becomes a space. If false, it maps to the raw vocabulary string, and tokens are space-separated. The
    default follows the tokenizers library: decode as text only if the file specifies a byte-level decoder.

    Attributes:
        separator: Trailing bytes of a token that are emitted only if another token follows.
    """

    def __init__(self, tokenizer_json: str, as_text: bool | None = None):
        config = json.loads(tokenizer_json)
        decoder = config["decoder"]
        eow_suffix = config["model"].get("end_of_word_suffix") or ""
        if as_text is None and decoder and decoder["type"] != "ByteLevel":
            raise ValueError(
                f"a {decoder['type']} decoder is not supported; choose as_text"
            )
        as_text = bool(decoder) if as_text is None else as_text
        self.separator = b" " if eow_suffix or not as_text else b""

        def token_to_bytes(token: str) -> bytes:
            if not as_text:
                return token.encode() + self.separator
            stem = token.removesuffix(eow_suffix)
            return bytes(map(_CHAR_TO_BYTE.__getitem__, stem)) + (
                self.separator if stem != token else b""
            )

        self.of_id = {
            token_id: token_to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        self.of_id |= {
            token["id"]: token["content"].encode() + self.separator
            for token in config["added_tokens"]
        }


class StreamingDecoder:
    """Incremental decoder from token ids to text. The output does not depend on how the ids are batched.

    Incomplete UTF-8 sequences and any pending separator are buffered between calls. Invalid byte
    sequences are replaced with U+FFFD.
    """

    def __init__(self, byte_table: TokenByteTable):
        self._spellings = byte_table
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._due = b""

    def push(self, ids: Iterable[int]) -> str:
        """Consume ``ids`` and return the newly decoded text that later ids cannot change."""
        buffer = self._due + b"".join(filter(None, map(self._spellings.of_id.get, ids)))
        ready_bytes = buffer.removesuffix(self._spellings.separator)
        self._due = buffer[len(ready_bytes) :]
        return self._characters.decode(ready_bytes)

    def finish(self) -> str:
        """Flush any remaining text and reset the decoder for reuse."""
        self._due = b""
        return self._characters.decode(b"", final=True)


def _make_packed_decoder(
    spark: SparkSession, path: str | Path, as_text: bool | None
) -> Callable[[pa.Array], pa.Array]:
    set_default_arrow_batch_size(spark)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    get_byte_table = cache_per_worker(
        spark, lambda: TokenByteTable(tokenizer_json, as_text)
    )

    def decode(packed: bytes) -> str:
        decoder = StreamingDecoder(get_byte_table())
        ids = np.frombuffer(packed, "<u4")
        batch_starts = range(0, len(ids), _DECODE_BATCH_SIZE)
        parts = [
            decoder.push(ids[start : start + _DECODE_BATCH_SIZE].tolist())
            for start in batch_starts
        ]
        return "".join(parts) + decoder.finish()

    return lambda batch: pa.array(
        list(map(decode, iter_text_bytes(batch))), pa.string()
    )
