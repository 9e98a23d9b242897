"""SentencePiece models run by the tokenizers library.

The model file is read field by field; its normalizer, space marker, piece scores
and byte fallback are rebuilt as a tokenizer of that library, which encodes
batches on several threads.  Decoding joins the bytes of the pieces."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.tokens import WordEncoder

SPACE = "▁"
# Field numbers of the model file, and kinds of model and piece.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER, BYTE = 1, 2, 4, 6


def _number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 128:
            return value, at


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of the fields of a protobuf message."""
    at = 0
    while at < len(data):
        tag, at = _number(data, at)
        size = {1: 8, 5: 4}.get(tag & 7)
        if tag & 7 == 0:
            value, at = _number(data, at)
        else:
            if size is None:
                size, at = _number(data, at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


@dataclass
class PieceModel:
    """A SentencePiece model: pieces with score and kind, and what its text is like."""

    data: bytes

    def __post_init__(self) -> None:
        parts = list(fields(self.data))
        trainer, normal = ({k: v for n, x in parts if n == which for k, v in fields(x)} for which in (TRAINER, NORMALIZER))
        pieces = [dict(fields(x)) for n, x in parts if n == PIECE]
        self.pieces = [(p[1].decode(), struct.unpack("<f", p.get(2, b"\0\0\0\0"))[0], p.get(3, NORMAL)) for p in pieces]
        self.kind, self.fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        self.charsmap, self.prefix, self.squeeze = normal.get(2, b""), bool(normal.get(3, 1)), bool(normal.get(4, 1))
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")

    @cached_property
    def tokenizer(self):
        """The model without its text preparation."""
        from tokenizers import Tokenizer, models

        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        if self.kind == UNIGRAM:
            return Tokenizer(models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.fallback))
        ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        usable = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER)}
        merges = [(-score, ids[p], i, (p[:i], p[i:])) for p, score in usable.items() for i in range(1, len(p)) if p[:i] in usable and p[i:] in usable]
        unk = self.pieces[unknown][0]
        return Tokenizer(models.BPE(ids, [x[3] for x in sorted(merges)], unk_token=unk, fuse_unk=True, byte_fallback=self.fallback))

    @cached_property
    def normalizer(self):
        from tokenizers import normalizers

        return normalizers.Precompiled(self.charsmap) if self.charsmap else None

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(lambda words: [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)])

    @cached_property
    def spaced(self) -> bool:
        """Whether no piece goes on after a word's end, so that words can be encoded one by one."""
        return not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _, _ in self.pieces)

    def prepared(self, text: str) -> str:
        """The text as the pieces have it."""
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        text = re.sub(" +", " ", text.strip(" ")) if self.squeeze else text
        return (" " * (self.prefix and bool(text)) + text).replace(" ", SPACE)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        ready = [self.prepared(x) for x in texts]
        word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        return self.encoder.encode([word.findall(x) if self.spaced else [x] for x in ready])

    @cached_property
    def _bytes(self) -> list[bytes]:
        plain = {NORMAL: lambda p: p.replace(SPACE, " ").encode(), USER: lambda p: p.replace(SPACE, " ").encode()}
        plain |= {BYTE: lambda p: bytes([int(p[3:5], 16)]), UNKNOWN: lambda p: " ⁇ ".encode()}
        return [plain.get(kind, lambda p: b"")(p) for p, _, kind in self.pieces]

    def decode(self, ids: bytes) -> str:
        """The text of ids given as little-endian unsigned 32-bit numbers."""
        table = self._bytes
        data = b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return data[self.prefix and data[:1] == b" " :].decode("utf-8", "replace")


@cache
def _model(data: bytes) -> PieceModel:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    return PieceModel(data)


def encode_documents(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`doc_id`, the token ids as `ids` (binary, little-endian unsigned 32-bit) and
    the text decoded from them as `decoded`, for each row of `docs`.  A null text
    counts as empty and has no ids; other columns are ignored."""
    with open(model_file, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(data.value)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                ids = model.encode(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": [model.decode(x) for x in ids]})

    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.mapInPandas(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's token ids, and a checksum of the text they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = F.col("decoded").cast("binary")
    return pieces.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), F.octet_length(decoded).cast("long").alias("decoded_bytes"), F.crc32(decoded).alias("decoded_crc32"))
