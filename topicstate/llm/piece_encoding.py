"""SentencePiece encoding and decoding of whole texts with a merge-type (BPE) model.

The encoder finds the result of all merges without running them over the text.
A sequence of pieces is what merging gives exactly if every two neighbours stay
apart when their joined text is merged again.  So it takes the longest piece at
each place (Aho-Corasick), checks it against the piece before by re-merging the
two, tries shorter pieces where that fails, and steps back when none is left.  A
bit per position marks where no piece fits, so no position is tried twice.

No piece holds a space mark after another character, so texts are cut before
spaces, and the ids of recent cuts are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: The score of two neighbours that make no piece.
NEVER = float("-inf")
#: Entries of each memory of earlier results, and the longest text remembered.
REMEMBERED, LONGEST = 150_000, 40
#: Rows of a batch handled at once.
PIECE = 256


class Vocabulary(NamedTuple):
    """What encoding needs of a model: texts and scores of its pieces, and the ids of its 256 byte pieces."""

    pieces: list[str | None]
    scores: list[float]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file; control, unknown and byte pieces have no text."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        return cls([None if special(i) else model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class PieceCodec:
    """Encodes and decodes texts as the model's own library does, without begin or end ids or sampling."""

    def __init__(self, vocabulary: Vocabulary):
        self.scores = {p: s for p, s in zip(vocabulary.pieces, vocabulary.scores) if p is not None}
        self.coded = {p: np.int32(i).tobytes() for i, p in enumerate(vocabulary.pieces) if p is not None}
        self.byte_ids = vocabulary.byte_ids
        self.bytes = [(p or "").replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for byte, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([byte])
        # single characters are always there before any merge, also those that are no piece themselves
        texts = self.coded.keys() | {c for p in self.coded for c in p}
        self.matcher = ahocorasick.Automaton()
        for text in texts:
            self.matcher.add_word(text, (len(text) - 1, text))
        self.matcher.make_automaton()
        #: for each piece the longest piece that it begins with
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in texts), "") for t in texts}
        # cut where no piece reaches across: before spaces, and between letters and others
        letter, other = "[^\\W\\d_²-¾]", f"(?:[\\W\\d_²-¾](?<![{SPACE}\\n]))"
        finest = f"{SPACE}*{letter}+|{SPACE}*{other}+|{SPACE}+|\\n"
        choices = [re.compile(cut) for cut in (finest, f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")]
        self.cuts = next(c for c in choices if all(c.fullmatch(p) and c.findall(p) == [p] for p in self.coded))
        self.fits: dict[tuple[str, str], str] = {}
        #: ids of recent cuts; when the memory is full, it is kept as the older one until it is full again
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until no two make a piece."""
        parts, score_of = list(text), self.scores.get
        scores = [score_of(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != NEVER:
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score_of(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = score_of(parts[at] + parts[at + 1], NEVER)
        return parts

    def fitting(self, left: str, right: str) -> str:
        """The longest beginning of ``right`` that is a piece and stays apart from ``left``, or nothing.

        Two pieces stay apart if merging their joined text gives them again; an
        empty left side tests the right one alone.
        """
        found = right
        while found and self.merged(left + found) != ([left, found] if left else [found]):
            found = self.shorter.get(found, "")
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        self.fits[left, right] = found
        return found

    def split(self, text: str) -> list[str]:
        """The pieces of a text, spaces already marked; characters that no piece holds stand alone."""
        longest = {end - before: piece for end, (before, piece) in self.matcher.iter(text)}
        known, failed, found, at, before = self.fits.get, bytearray(len(text) + 1), [], 0, ""
        piece = longest.get(0) or text[:1]
        while at < len(text):
            fits = known((before, piece))
            if fits is None:
                fits = self.fitting(before, piece)
            if not fits:  # nothing goes on from here: take back the piece before and try a shorter one
                failed[at] = True
                last = found.pop()
                at -= len(last)
                before, piece = found[-1] if found else "", self.shorter.get(last, "")
            elif failed[at + len(fits)]:
                piece = self.shorter.get(fits, "")
            else:
                found.append(fits)
                at += len(fits)
                before, piece = fits, longest.get(at) or text[at : at + 1]
        return found

    def _cut_ids(self, cut: str) -> bytes:
        ids = self.older.pop(cut, None) or b"".join([self.coded.get(p) or self._byte_ids(p) for p in self.split(cut)])
        if len(cut) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.older, self.known = self.known, {}
            self.known[cut] = ids
        return ids

    def _byte_ids(self, letter: str) -> bytes:
        return np.array([self.byte_ids[b] for b in letter.encode()], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        cuts = self.cuts.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join([self.known.get(c) or self._cut_ids(c) for c in cuts]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space put before a text goes, and bytes that are no UTF-8 become U+FFFD each."""
        data = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        if data[:1] == b" ":
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return "".join("�" if "\udc80" <= c <= "\udcff" else c for c in data.decode(errors="surrogateescape"))


_codecs: dict[int, PieceCodec] = {}


def _coded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    key = hash((len(vocabulary.pieces), *vocabulary.pieces, *vocabulary.scores))
    codec = _codecs.get(key) or _codecs.setdefault(key, PieceCodec(vocabulary))
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            piece = batch.slice(at, PIECE)
            ids = [codec.encode(t or "") for t in piece["_text"].to_pylist()]
            bounds = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(piece[c] for c in piece.schema.names if c != "_text"),
                 pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ids))),
                 pa.array([codec.decode(i) for i in ids], pa.string())],
                names=[*(c for c in piece.schema.names if c != "_text"), "_ids", "_decoded"])


def encode_pieces(docs: DataFrame, model: str, text_column: str = "text", ids_column: str = "token_ids",
                  decoded_column: str = "decoded") -> DataFrame:
    """Add the ids of each row's whole text, and the text that the ids decode to.

    ``model`` is the path of a SentencePiece model file of merge type on the
    machine that plans the job.  Null texts count as empty and get no ids and an
    empty decoded text.  Columns that already have the new names are replaced;
    all others stay, and rows are neither dropped nor merged.
    """
    vocabulary = Vocabulary.load(model)
    kept = [c for c in docs.columns if c not in (ids_column, decoded_column)]
    names = [f"_{k}" for k in range(len(kept))]
    given = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)), F.col(f"`{text_column}`").alias("_text"))
    schema = StructType([*given.drop("_text").schema, StructField("_ids", ArrayType(IntegerType())), StructField("_decoded", StringType())])
    coded = given.mapInArrow(lambda batches: _coded(batches, vocabulary), schema)
    return coded.toDF(*kept, ids_column, decoded_column)


def model_path(folder: str | None = None) -> str:
    """The 32,000-piece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and decoded text, to compare tokenisations without storing them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode_pieces(docs, model_path()).drop("text")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
