"""Encode texts with a SentencePiece model through tables of distinct words.

When no piece of the model has the white-space mark after another character,
no merge can cross the start of a marked word.  A text's ids are then those of
its marked words in order.  Each distinct word of a batch is segmented once by
the library, and the ids are joined back by position.  A model with pieces that
do cross is used on whole texts instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators.batches import map_batches
from ridepulse.sources.tables import read_table

MODEL_NAME = "piece_bpe_32k.model"
#: Characters of words that a task remembers between batches; the table then takes about 200 MB.
TABLE_CHARS = 6_000_000
ROWS_AT_ONCE = 256
#: A word with the spaces before it; spaces at a text's end are a word too.
MARKED_WORD = re.compile(" *[^ ]+| +")


class WordEncoder:
    """Encodes and decodes whole texts exactly as the library does."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.table: dict[str, tuple[str, int, str]] = {}
        self.chars = 0
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        # Also needed: a mark before the text, and every space kept.
        self.by_word = (not any("▁" in name.lstrip("▁") for name in names)
                        and "".join(self.pieces.encode("a  b ", out_type=str)) == "▁a▁▁b▁")

    def _segment(self, words: list[str]) -> None:
        """Add words to the table: ids as text, their number, and the decoded word."""
        # The library marks the start of a text, which here stands for the word's first
        # space.  It marks no empty text, so a lone space is given its piece.
        encoded = [ids or [self.pieces.piece_to_id("▁")] for ids in self.pieces.encode([w[1:] for w in words], num_threads=1)]
        for word, ids, decoded in zip(words, encoded, self.pieces.decode(encoded), strict=True):
            self.table[word] = (",".join(map(str, ids)), len(ids), " " + decoded)
            self.chars += len(word)

    def encode(self, texts: list[str]) -> Iterator[tuple[str, int, str]]:
        """(ids joined by commas, number of ids, decoded text) of each text."""
        if not self.by_word:
            for text in texts:
                ids = self.pieces.encode(text)
                yield ",".join(map(str, ids)), len(ids), self.pieces.decode(ids)
            return
        marked = [MARKED_WORD.findall(" " + text.replace("▁", " ")) if text else [] for text in texts]
        self._segment(list(set().union(*marked).difference(self.table)))
        for words in marked:
            found = [self.table[w] for w in words]
            yield ",".join([f[0] for f in found]), sum([f[1] for f in found]), "".join([f[2] for f in found])[1:]
        if self.chars > TABLE_CHARS:
            self.table.clear()
            self.chars = 0


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ids joined by commas, their number, and the text decoded from them.

    No begin or end ids and no sampling.  A null text counts as empty, and an
    empty text has no ids.  Repeated rows and null ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = list(encoder.encode([text or "" for text in part.column(1).to_pylist()]))
                ids, counts, decoded = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.string()), pa.array(counts, pa.int64()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "n_tokens", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, encode, f"doc_id {rows.schema[0].dataType.simpleString()}, ids string, n_tokens long, decoded string")


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Number of ids of each document, with digests of the ids and of the text decoded from them."""
    return encode_texts(docs, model).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                            F.sha2("decoded", 256).alias("decoded_sha256"))


def read_model(folder: str | None = None) -> bytes:
    """The model file, from ``folder`` or the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_NAME), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every stored document."""
    return token_digests(read_table(spark, folder, "documents"), read_model())
