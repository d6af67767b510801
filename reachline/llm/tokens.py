"""SentencePiece encoding that keeps where every piece came from, and decoding.

The normaliser compiled into a model replaces, at each place in a text, the
longest prefix its character map knows, and records for every byte it writes
which source byte it stems from. Pieces tile the normalised text, so looking up
their borders in that alignment gives each piece its byte span in the source.
A model whose map is empty only marks blanks, and the alignment is then known
without a lookup, unless the text itself holds the sign that marks them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text encoded before the pieces are handed on.
PORTION = 2 << 20
MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁".encode()


def model_path(folder: str | None = None) -> str:
    """The model file in a folder, TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Codec:
    """One loaded model; built in each Python worker from the file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.pieces = SentencePieceProcessor(model_proto=model)
        self.normalizer = SentencePieceNormalizer(model_proto=model)
        spec = ModelProto.FromString(model).normalizer_spec
        self.plain = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces and spec.escape_whitespaces
        self.prefixed = spec.add_dummy_prefix
        size = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(size)]
        # Bytes each piece takes up in the source when blanks are single bytes again.
        self.widths = np.array([1 if self.pieces.is_byte(i) else len(p.replace("▁", " ").encode())
                                for i, p in enumerate(names)], np.int64)
        self.unknown = self.pieces.unk_id()
        self.decimals = [str(i) for i in range(size)]

    def encode(self, text: bytes) -> list[int]:
        return self.pieces.encode(text)

    def spans(self, text: bytes, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First byte and byte after the last of each piece in the source text. A piece
        for a single byte of a character stands for that byte."""
        ids = np.asarray(ids, np.int64)
        if not len(ids):
            return ids, ids
        if self.plain and BLANK not in text and not (ids == self.unknown).any():
            ends = np.cumsum(self.widths[ids]) - self.prefixed
            return np.maximum(np.concatenate([[0], ends[:-1]]), 0), ends
        pieces = self.pieces.encode(text, return_type=bytes)
        widths = [1 if self.pieces.is_byte(int(i)) else len(p) for i, p in zip(ids, pieces)]
        normal, source = self.normalizer.normalize(text, with_offsets=True)
        borders = np.minimum(np.concatenate([[0], np.cumsum(widths)]), len(source) - 1)
        places = np.asarray(source, np.int64)[borders]
        return places[:-1], places[1:]

    def decode(self, ids: list[int]) -> str:
        return self.pieces.decode(ids)


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(path: str | None) -> bytes:
    """A model is a file of well under a megabyte, so it travels with the tasks."""
    with open(path or model_path(), "rb") as f:
        return f.read()


def encode(docs: DataFrame, path: str | None = None, keep: list[str] | None = None,
           text_col: str = "text") -> DataFrame:
    """The columns in ``keep`` (``doc_id`` unless given) with ``ids``, the piece ids of
    a text without begin and end marks, and ``starts`` and ``ends``, the source bytes
    each piece stands for. Null counts as empty; an empty text has no pieces."""
    model = read_model(path)
    kept = docs.select(*(keep or ["doc_id"]), F.col(text_col).cast("binary").alias("_source"))
    schema = T.StructType([*kept.schema.fields[:-1], *[T.StructField(n, T.ArrayType(T.IntegerType()))
                                                       for n in ("ids", "starts", "ends")]])

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = codec(model)
        for batch in batches:
            texts = batch.pop("_source")
            # A portion of the text at a time, as pieces take many times its memory.
            portion = texts.map(lambda t: len(t or b"")).cumsum() // PORTION
            for _, part in texts.groupby(portion):
                rows = []
                for t in part:
                    t = bytes(t or b"")
                    ids = c.encode(t)
                    rows.append([np.asarray(x, np.int32) for x in (ids, *c.spans(t, ids))])
                out = batch.loc[part.index].copy()
                for i, name in enumerate(("ids", "starts", "ends")):
                    out[name] = pd.Series([r[i] for r in rows], index=part.index, dtype=object)
                yield out

    return kept.mapInPandas(pieces, schema)


def decode(ids: Column, path: str | None = None) -> Column:
    """The text that piece ids spell; empty for null or no ids."""
    model = read_model(path)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        c = codec(model)
        for batch in batches:
            yield pd.Series(["" if x is None else c.decode([int(i) for i in x]) for x in batch], dtype=object)

    return text(ids)


def round_trip(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again, keeping digests instead of the
    pieces: one row per document with its id, the number of ids, SHA-256 of the
    ids written in decimal with commas and of the decoded text, and the source
    bytes covered by the pieces' spans. Other columns are left out."""
    model = read_model(path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        c = codec(model)
        sha = hashlib.sha256
        for batch in texts:
            rows = []
            for t in batch:
                t = bytes(t or b"")
                ids = c.encode(t)
                starts, ends = c.spans(t, ids)
                listed = ",".join([c.decimals[i] for i in ids])
                rows.append((len(ids), sha(listed.encode()).hexdigest(), sha(c.decode(ids).encode()).hexdigest(),
                             int((ends - starts).sum())))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    return docs.select(F.col(id_col), digests(F.col(text_col).cast("binary")).alias("d")).select(id_col, "d.*")
