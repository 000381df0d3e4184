"""Byte-pair encoding and decoding in linear time.

The encoder never replays merges. An Aho-Corasick automaton finds the longest
vocabulary entry at every byte; the encoder takes it if it may follow the token
before it, tries shorter entries otherwise, and steps back from dead ends. Two
tokens may stand side by side if merging their joined bytes would leave them
apart. A sequence whose neighbours all agree is the one that merging gives.
Decoding copies byte ranges out of one table of all vocabulary entries.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, map_arrow, text_slices

VOCABULARY_FILE = "byte_bpe_50k.json"
# How byte-level tokenizers cut text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces between single blanks and line feeds can be cut without the pattern above.
NOT_PLAIN = re.compile(r"\s\s|\0")
REMEMBERED_PIECES = 150_000
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairCodec:
    """Encoder and decoder for one byte-level vocabulary file, given as its JSON text."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        letters = byte_letters()
        vocabulary = {bytes(letters[c] for c in token): i for token, i in data["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.ids = vocabulary
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        entries = [b""] * size
        for token, i in vocabulary.items():
            entries[i] = token
        for token, i in self.special.items():
            entries[i] = token.encode()
        self.entries = entries
        self.blob = np.frombuffer(b"".join(entries), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(e) for e in entries])])
        self.born = [-1] * size  # the merge that makes a token; -1 for single bytes
        self.halves = [(-1, -1)] * size
        self.merges = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = (bytes(letters[c] for c in half) for half in (pair.split(" ") if isinstance(pair, str) else pair))
            whole, pair = vocabulary[left + right], (vocabulary[left], vocabulary[right])
            self.merges.setdefault(pair, rank)
            if self.born[whole] < 0:
                self.born[whole], self.halves[whole] = rank, pair
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in vocabulary.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.may_follow = lru_cache(maxsize=REMEMBERED_PIECES)(self._may_follow)
        self.lengths = [len(e) for e in entries]
        self.shorter = [self._shorter(i) for i in range(size)]
        self.known: dict[str, bytes] = {}
        self.fading: dict[str, bytes] = {}
        self.special_cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these two.

        Undo merges at the seam, newest first. At each moment the tokens that
        touch the seam must not have had an earlier merge with each other than
        the one that took either away; of equal merges the leftmost is first.
        """
        left_ends = right_ends = NEVER
        while True:
            joint = self.merges.get((left, right))
            if joint is not None and joint < left_ends and joint <= right_ends:
                return False
            left_born, right_born = self.born[left], self.born[right]
            if left_born < 0 and right_born < 0:
                return True
            if left_born > right_born:
                left, left_ends = self.halves[left][1], left_born
            else:
                right, right_ends = self.halves[right][0], right_born

    def _shorter(self, token: int) -> int:
        """The longest other vocabulary entry that the token starts with, or -1."""
        text = self.entries[token]
        return next((i for n in range(len(text) - 1, 0, -1) if (i := self.ids.get(text[:n])) is not None), -1)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of bytes that merging may join freely."""
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        text, lengths, may_follow = piece.decode("latin-1"), self.lengths, self.may_follow
        out = [token for _, token in self.automaton.iter_long(text)]
        agreed = 1
        while agreed < len(out) and may_follow(out[agreed - 1], out[agreed]):
            agreed += 1
        if agreed == len(out):
            return out  # taking the longest entry each time was right
        longest = [-1] * len(piece)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - lengths[token]] = token  # ends only grow, so the last one is the longest
        token = out[agreed]
        del out[agreed:]
        at, dead, size = sum([lengths[t] for t in out]), set(), len(piece)
        while at < size:
            while token >= 0 and (at + lengths[token] in dead or out and not may_follow(out[-1], token)):
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at += lengths[token]
                token = longest[at] if at < size else -1
            else:
                dead.add(at)
                token = out.pop()
                at -= lengths[token]
        return out

    def _packed(self, piece: str) -> bytes:
        packed = self.fading.get(piece)
        if packed is None:
            ids = [i for part in PIECES.findall(piece) for i in self.encode_piece(part.encode())]
            packed = array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()
        if len(piece) < 64:
            if len(self.known) >= REMEMBERED_PIECES:
                self.fading = dict(self.known)  # pieces met again before the next time return from here
                self.known.clear()
            self.known[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if self.special_cut and any(s in text for s in self.special):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._encode(part)
                            for part in self.special_cut.split(text))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if NOT_PLAIN.search(text):
            pieces = PIECES.findall(text)
        else:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        known, packed = self.known.get, self._packed
        return b"".join([known(p) or packed(p) for p in pieces if p])

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        out = []
        for part in np.array_split(tokens, len(tokens) // 1_000_000 + 1):
            starts = self.offsets[part]
            lengths = self.offsets[part + 1] - starts
            shift = starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(part) else starts
            out.append(self.blob[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(out).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> PairCodec:
    """One codec per vocabulary and Python process."""
    return PairCodec(spec)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """A vocabulary file's text; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    Returns one row per input row: id, ids (binary, little-endian unsigned
    32-bit integers), decoded. Null and empty texts give no ids and an empty
    text; strings of special tokens inside a text become those tokens. The
    vocabulary travels to the executors, which need no file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = codec(shared.value)
        for batch in text_slices(batches, "text"):
            ids = [pairs.encode(text) if text else b"" for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return map_arrow(picked, run, f"doc_id {kind}, ids binary, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_round_trip_job(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    return token_digests(encode_and_decode(documents(spark, base), read_vocabulary()))


def encode_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids per document, ready for training."""
    encoded = encode_and_decode(docs, read_vocabulary())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
