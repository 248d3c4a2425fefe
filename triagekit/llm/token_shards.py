"""Binary shard format for the token ids of a sequence of documents.

Sections, in order and all little-endian:

1. The concatenated token ids of all documents, 2 or 4 bytes each. A trainer can memory-map them.
2. The document boundary offsets into that array, Elias-Fano encoded.
3. The document ids relative to the first, Elias-Fano encoded. Documents with a null id come first and have no entry.
4. A footer: the sizes of the three sections, the first document id, the bytes per token and the magic bytes.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from triagekit.llm.elias_fano import EliasFano, encode

_FOOTER_FORMAT = "<QQQqB7s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC_BYTES = b"TOKENS1"


class ShardWriter:
    """Streaming writer for a shard. Documents must be appended in ascending id order."""

    def __init__(self, file: BinaryIO, vocabulary_size: int):
        self._file = file
        self._token_type = np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")
        self._lengths = [np.zeros(1, np.int64)]
        self._doc_ids = [np.zeros(0, np.int64)]
        self.documents = self.tokens = 0

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        self._file.write(tokens.astype(self._token_type).tobytes())
        self._lengths.append(lengths)
        self._doc_ids.append(doc_ids.drop_null().to_numpy().astype(np.int64))
        self.documents += len(lengths)
        self.tokens += len(tokens)

    def finish(self) -> None:
        """Write the index and the footer."""
        doc_ids = np.concatenate(self._doc_ids)
        first_id = int(doc_ids[0]) if len(doc_ids) else 0
        encoded_boundaries = encode(np.concatenate(self._lengths).cumsum())
        encoded_doc_ids = encode((doc_ids - first_id).view(np.uint64))
        width = self._token_type.itemsize
        footer = struct.pack(
            _FOOTER_FORMAT,
            self.tokens * width,
            len(encoded_boundaries),
            len(encoded_doc_ids),
            first_id,
            width,
            _MAGIC_BYTES,
        )
        self._file.write(encoded_boundaries + encoded_doc_ids + footer)


class ShardReader:
    """Random-access reader for a seekable shard file. Only the encoded index is held in memory."""

    def __init__(self, file: BinaryIO):
        self._file = file
        body_bytes = file.seek(0, 2) - _FOOTER_BYTES
        file.seek(max(body_bytes, 0))
        footer = file.read(_FOOTER_BYTES).rjust(_FOOTER_BYTES)
        token_bytes, boundary_bytes, doc_id_bytes, self._first_id, width, magic = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        if (
            magic != _MAGIC_BYTES
            or token_bytes + boundary_bytes + doc_id_bytes != body_bytes
        ):
            raise ValueError("not a complete token file")
        self._token_type = np.dtype(f"<u{width}")
        file.seek(token_bytes)
        self._boundaries = EliasFano(file.read(boundary_bytes))
        self._names = EliasFano(file.read(doc_id_bytes))
        self._unnamed = len(self) - len(self._names)

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents ``start`` to ``stop - 1``, plus the end offset of the last one."""
        return self._boundaries.select(np.arange(start, stop + 1)).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        non_null_indices = np.arange(max(start, self._unnamed), stop) - self._unnamed
        values = self._names.select(non_null_indices).view(np.int64) + self._first_id
        return pa.concat_arrays(
            [
                pa.nulls(stop - start - len(non_null_indices), pa.int64()),
                pa.array(values),
            ]
        )

    def tokens(self, begin: int, end: int) -> np.ndarray:
        """Read the token ids between two offsets."""
        self._file.seek(int(begin) * self._token_type.itemsize)
        return np.frombuffer(
            self._file.read(int(end - begin) * self._token_type.itemsize),
            self._token_type,
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``. Raises KeyError if it is not found."""
        relative_id = doc_id - self._first_id
        rank = bisect_left(
            range(len(self._names)),
            relative_id,
            key=lambda index: int(self._names.select([index])[0]),
        )
        if (
            rank == len(self._names)
            or int(self._names.select([rank])[0]) != relative_id
        ):
            raise KeyError(doc_id)
        return self.tokens(
            *self.offsets(self._unnamed + rank, self._unnamed + rank + 1)
        )
