"""Byte-level BPE encoding and decoding with a lazily built transducer.

The merge ranks are compiled on demand into a deterministic finite-state
transducer. A state is what the future can depend on: the bytes that may still
belong to a longer token, and the tokens before them. Reading a byte leads to the
next state and names the token that ends there. Tokens are emitted once no open
token reaches back over them, so the lookahead is bounded by the vocabulary.
States and arcs are created when a text first needs them.

Which token ends a prefix is decided by a property of BPE: a token sequence is
the encoding of its bytes exactly if every two neighbours, joined and encoded
again, give the same two tokens.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How texts are cut into pieces before merging; ranks were learned within such pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTI_RANKS = "byte_bpe_multi_50k.tiktoken"

MAX_STATES = 250_000  # the transducer starts anew beyond this; results don't depend on it
MAX_CHUNKS = 300_000  # same for the table of strings already encoded
LONGEST_KEPT = 48     # longer strings rarely come again
CLOSED = b""          # marks places in a state where no later token can start


def ranks_file(path: str | None = None) -> str:
    """``path``, or the multilingual ranks in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MULTI_RANKS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    """Encodes one piece at a time, byte by byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.open_prefixes = {t[:k] for t in ranks for k in range(1, len(t))}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._reset()

    def _reset(self) -> None:
        # A state has the bytes that may still belong to a longer token, and for each
        # place in them where one can start, the token before it (none at the start).
        self.states: list[tuple[tuple, bytes]] = [((None,), b"")]
        self.numbers = {self.states[0]: 0}
        self.arcs: dict[int, tuple[int, bytes, bool]] = {}
        self.pairs: dict[tuple[bytes | None, bytes], bool] = {}

    def last_merge(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes ``token``; null for one byte, or if
        merging its bytes by rank never arrives at the token."""
        if token not in self.halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 40:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def may_follow(self, before: bytes | None, token: bytes) -> bool:
        """Whether merging keeps the border between two neighbours. Undoes their
        merges from the latest on; the border falls if the parts that met there
        at some time had a merge that came before the next one on either side."""
        if len(token) > 1 and self.last_merge(token) is None:
            return False
        if before is None:
            return True
        ranks, left, right = self.ranks, before, token
        until = 1 << 40  # the merge that ended the time at which left and right touched
        while True:
            joined = ranks.get(left + right, 1 << 40)
            # Of equal merges the left one comes first: one that ended on the left side wins a tie.
            if joined < until or joined == until < 1 << 40 and not left_ended:
                return False
            if len(left) == 1 and len(right) == 1:
                return True
            left_ended = len(right) == 1 or len(left) > 1 and ranks[left] > ranks[right]
            if left_ended:
                until, left = ranks[left], self.last_merge(left)[1]
            else:
                until, right = ranks[right], self.last_merge(right)[0]

    def _arc(self, state: int, byte: int) -> tuple[int, bytes, bool]:
        """Next state, the token that ends here, and whether all tokens so far
        are final. The slow path, taken once for each arc."""
        ends, data = self.states[state]
        data += bytes((byte,))
        n = len(data)
        live, last = [], None
        for start, before in enumerate(ends):
            if before is not CLOSED:
                token = data[start:]
                if last is None and token in self.ranks:
                    fits = self.pairs.get((before, token))
                    if fits is None:
                        fits = self.pairs[before, token] = self.may_follow(before, token)
                    if fits:
                        last = token
                # A later token can start where the open bytes begin a longer token, or at the end.
                if token not in self.open_prefixes:
                    before = CLOSED
            if live or before is not CLOSED:
                live.append(before)
        live.append(last)
        first = n + 1 - len(live)
        new = (tuple(live), data[first:])
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        arc = self.arcs[state << 8 | byte] = number, last, first == n
        return arc

    def encode(self, piece: bytes) -> list[int]:
        """Ranks of the tokens of one piece. Each byte tells which token ends the
        prefix read so far; once no open token crosses a place, the tokens
        before it are emitted, walking back from there."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) > MAX_STATES:
            self._reset()
        out: list[int] = []
        ends: list[bytes] = []
        state, arcs = 0, self.arcs
        for byte in piece:
            state, last, final = arcs.get(state << 8 | byte) or self._arc(state, byte)
            ends.append(last)
            if final:
                out += self._path(ends)
                ends.clear()
        return out + self._path(ends)

    def _path(self, ends: list[bytes]) -> list[int]:
        path, at = [], len(ends)
        while at:
            last = ends[at - 1]
            path.append(self.ranks[last])
            at -= len(last)
        return path[::-1]


class _Chunks(dict):
    """Short string to its packed ids, filled by the transducer."""

    def __init__(self, transducer: MergeTransducer):
        super().__init__()
        self.transducer = transducer
        self.split = regex.compile(PIECES).findall

    def __missing__(self, chunk: str) -> bytes:
        pieces = self.split(chunk)
        if len(pieces) == 1:
            ids = self.transducer.encode(chunk.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        else:  # mostly a known word with a punctuation mark
            packed = b"".join([self[piece] for piece in pieces])
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= MAX_CHUNKS:
                self.clear()
            self[chunk] = packed
        return packed


class Codec:
    """Texts to packed ids (little-endian unsigned 32-bit) and back."""

    # Where the cut before every space and around every line end could differ from
    # PIECES: other or longer white space, and the mark used for cutting itself.
    odd_space = re.compile(r"\s\s\s|\s\s\Z|[^\S \n]|\0").search

    def __init__(self, ranks: dict[bytes, int]):
        self.chunks = _Chunks(MergeTransducer(ranks))
        # All tokens in one row of bytes, with the start and length of each.
        known = sorted((rank, token) for token, rank in ranks.items())
        self.bytes = np.frombuffer(b"".join(token for _, token in known), np.uint8)
        self.lengths = np.zeros(known[-1][0] + 1 if known else 0, np.int64)
        self.lengths[[rank for rank, _ in known]] = [len(token) for _, token in known]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.odd_space(text):
            chunks = self.chunks.split(text)
        else:
            chunks = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        return b"".join(map(self.chunks.__getitem__, chunks))

    def token_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, copied at once."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[ids] - ends + lengths, lengths)
        at += np.arange(len(at))
        return self.bytes[at].tobytes()

    def decode_stream(self, blocks: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids that arrive in blocks. Tokens may end inside a
        character; the UTF-8 state is carried until the rest has come."""
        utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for block in blocks:
            yield utf8.decode(self.token_bytes(np.frombuffer(block, "<u4")))
        yield utf8.decode(b"", final=True)

    def decode(self, ids: bytes, block: int = 1 << 16) -> str:
        return "".join(self.decode_stream(ids[i:i + block] for i in range(0, len(ids), block)))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec for each ranks file and Python worker."""
    return Codec(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_path: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of its texts in the binary column ``ids``, four
    bytes an id (little-endian). A column of that name is replaced. A null or
    empty text has no ids. Each row is encoded by itself, without a shuffle."""
    path = ranks_file(ranks_path)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(codec(path).encode)

    return docs.withColumn(ids, encoded(F.col(text)))


def decode_ids(df: DataFrame, ranks_path: str | None = None, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text of the packed ``ids``; null ids give an empty text."""
    path = ranks_file(ranks_path)

    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: codec(path).decode(x or b""))

    return df.withColumn(text, decoded(F.col(ids)))


def encode_and_decode(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the packed ``token_ids`` of its texts and what they decode to,
    ``decoded``, in one pass. Two column functions in a row would encode twice."""
    path = ranks_file(ranks_path)

    @F.pandas_udf("token_ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        ids = texts.map(codec(path).encode)
        return pd.DataFrame({"token_ids": ids, "decoded": ids.map(codec(path).decode)})

    return docs.withColumn("_both", both(F.col(text))).withColumns(
        {"token_ids": F.col("_both.token_ids"), "decoded": F.col("_both.decoded")}).drop("_both")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document: its number of tokens, and digests of
    the packed ids and of the decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
