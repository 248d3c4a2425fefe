"""Encode texts as token ids on the executors, using a tokenizer file in the Hugging Face tokenizers format."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from triagekit.llm.batches import (
    iter_text_bytes,
    cache_per_worker,
    slice_texts_by_bytes,
)
from triagekit.session import set_default_arrow_batch_size

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"
ENCODE_BATCH_BYTES = 6 * 2**20

EncodeTexts = Callable[[list[str]], Sequence[Sequence[int]]]

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CACHE_BYTES = 64 * 2**20
_WHITESPACE_PROBE_TEXT = (
    "  It's 12 o'clock,\tthe  END .\r\n\nnaïve; (x) so: \x0b\x0c日本 why?! etc. "
)
_TRAILING_PUNCTUATION_PATTERN = r"([a-z])([.,;:!?]+)$"


def resolve_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, directory: str | None = None
) -> Path:
    """Return the tokenizer path in ``directory`` (default: ``$TOKENIZER_DIR``). Executors do not read the file."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class Encoder:
    """A serialisable tokenizer that can be sent to executors.

    Attributes:
        encode: Maps an Arrow array of texts to lists of token ids. A null text maps to an empty list.
        vocabulary_size: The maximum token id plus one.
    """

    encode: Callable[[pa.Array], pa.ListArray]
    vocabulary_size: int


def build_hf_encoder(spark: SparkSession, path: str | Path) -> Encoder:
    """Build an encoder backed by the tokenizers library. It does not add special tokens, truncate or pad."""
    return build_encoder(spark, path, _load_hf_encode_fn)


def build_encoder(
    spark: SparkSession, path: str | Path, load_fn: Callable[[str], EncodeTexts]
) -> Encoder:
    """Build an encoder that is initialised once per Python worker by calling ``load_fn`` on the file contents.

    Tokenizers that discard whitespace encode word by word through a cache. Others encode whole texts.
    """
    set_default_arrow_batch_size(spark)
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    vocabulary_size = max(
        [
            len(config["model"]["vocab"]),
            *(token["id"] + 1 for token in config["added_tokens"]),
        ]
    )
    probe = " ".join(
        [
            _WHITESPACE_PROBE_TEXT,
            *(token["content"] for token in config["added_tokens"]),
        ]
    )

    def init_encode_fn() -> Callable[[pa.Array], pa.ListArray]:
        encode = load_fn(definition)
        encode_cached = WordCache(encode).encode
        encode_direct = partial(_encode_texts, encode)
        return (
            encode_cached
            if encode_cached(pa.array([probe])) == encode_direct(pa.array([probe]))
            else encode_direct
        )

    get_encode_fn = cache_per_worker(spark, init_encode_fn)
    return Encoder(lambda texts: get_encode_fn()(texts), vocabulary_size)


def token_ids(text: Column | str, encoder: Encoder, packed: bool = False) -> Column:
    """Return the full text's token ids as an array, or as binary if ``packed``. Null or empty text has no ids."""
    return map_token_ids(
        text,
        encoder,
        pack_ids if packed else lambda ids: ids,
        "binary" if packed else "array<int>",
    )


def token_count(text: Column | str, encoder: Encoder) -> Column:
    """Count the tokens in the full text. The token ids never leave the Python worker."""
    return map_token_ids(text, encoder, pc.list_value_length, "int")


def map_token_ids(
    text: Column | str,
    encoder: Encoder,
    transform: Callable[[pa.ListArray], pa.Array],
    return_type: str,
) -> Column:
    """Encode each text and apply ``transform`` to its ids in the same worker, returning a ``return_type`` column."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_texts_by_bytes(texts, ENCODE_BATCH_BYTES):
                yield transform(encoder.encode(texts[rows]))

    return arrow_udf(encode, return_type)(text)


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Pack each list of ids into one binary value of little-endian unsigned 32-bit integers."""
    offsets = (ids.offsets.to_numpy() * np.int64(4)).astype(np.int64)
    values = ids.values.to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())


def build_latin_fast_path(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """Build a function that normalises and pre-tokenises a word of Latin-1 letters, and returns None for other text.

    Normalisation and pre-tokenisation cost several times as much as merging. If the tokenizer never
    splits between these letters and maps each independently, a per-letter lookup table replaces both.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if tokenizer.pre_tokenizer
            else [(normalized, None)]
        )
        return [piece for piece, _ in pre_tokens]

    letters = "".join(filter(str.isalpha, map(chr, range(256))))
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in letters}
    is_word = re.compile(f"[{letters}]+").fullmatch
    probe = letters + letters[::-1]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = pre_tokenize(probe) == [probe.translate(char_map)] and not any(
        is_word(token.content) for token in added_tokens
    )
    return lambda text: (
        text.translate(char_map) if is_supported and is_word(text) else None
    )


class WordCache:
    """Cache of token ids per distinct word, for tokenizers that encode words independently of context.

    Trailing punctuation is treated as a separate word. Splitting, lookup and concatenation all run
    in Arrow. The cache is cleared when it exceeds its capacity.
    """

    def __init__(self, encode: EncodeTexts, capacity_bytes: int = _CACHE_BYTES):
        self._encode = encode
        self._capacity = capacity_bytes
        self._clear()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._clear()
        return _encode_by_word(
            texts.cast(pa.string()).fill_null(""), self._ids_of_punctuated
        )

    def _ids_of_punctuated(self, distinct_words: pa.Array) -> pa.ListArray:
        return _encode_by_word(
            pc.replace_substring_regex(
                distinct_words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            ),
            self._ids_of,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, _encode_texts(self._encode, new_words)]
        )
        return self._ids.take(cache_indices)

    def _clear(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    ids_per_word = encode_words(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
    )


def _load_hf_encode_fn(definition: str) -> EncodeTexts:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fast_path = build_latin_fast_path(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        if piece := fast_path(text):
            return [token.id for token in tokenize(piece)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return lambda texts: list(map(encode, texts))


def _encode_texts(encode: EncodeTexts, texts: pa.Array) -> pa.ListArray:
    chunks = [pa.array([], _TOKEN_IDS_TYPE)]
    for rows in slice_texts_by_bytes(texts, 2**12):
        chunks.append(
            pa.array(
                encode(
                    [
                        text.decode(errors="replace")
                        for text in iter_text_bytes(texts[rows])
                    ]
                ),
                _TOKEN_IDS_TYPE,
            )
        )
    return pa.concat_arrays(chunks)
