"""Byte-level BPE encoding and decoding.

Encoding compiles the merge ranks into a finite-state transducer that is
determinised as texts need it.  A path of the transducer is a way to cut the
bytes read so far into tokens, where each neighbouring pair of tokens is one that
the merges would leave apart; BPE's own result is the only such path for a whole
piece.  A state is the set of paths still open, each as the vocabulary prefix
being read and the tokens not yet agreed on; a step on a byte emits the tokens
that all open paths share.  No token is longer than the longest of the
vocabulary, so tokens come out after bounded lookahead.

Decoding joins the tokens' bytes and reads them through an incremental UTF-8
decoder, chunk by chunk, so a character may span tokens and chunks.

Defined results: a null text is encoded as the empty one, with no tokens.  Texts
that look like special tokens are encoded as ordinary text.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.llm.scratch import bound_batches, free_name
from farebox.sources.tables import read_table

# Pieces that are encoded by themselves; no token crosses their borders.
# Words come first, as most pieces are words; nothing else can begin like one.
SPLIT = r""" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
REMEMBERED = 200_000         # pieces whose tokens are kept; beyond, the half not seen for longest goes
MAX_STEPS = 150_000          # steps of the transducer kept; beyond, it starts afresh
LONG_PIECE = 64              # longer pieces (rare) are not remembered
DECODE_TOKENS = 1 << 16      # tokens decoded at a time
ROWS = 500                   # texts whose tokens a task holds at once
NEVER = 1 << 62              # after every rank
END, PATHS = -1, -2          # keys of a state beside its bytes


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Byte-level BPE of one piece at a time, by ranks.

    Two neighbouring tokens stay apart unless a merge crosses their border: one
    does where parts at the border form a token that ranks before what either part
    merges into by itself (of equal ranks, the leftmost goes first).  So all that a
    path needs of the token before the one it reads is that token's *border*: the
    parts at its right edge that could still merge, each with the rank that ends it.

    Each state is a dictionary from the next byte to (ids agreed on, next state).
    Under ``END`` it has the ids that follow if the piece ends there, and under
    ``PATHS`` the open paths it stands for.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longer: dict[bytes, int] = {}     # lowest rank of the tokens that go on from a prefix
        for token, rank in ranks.items():
            for end in range(1, len(token)):
                if rank < self.longer.get(token[:end], NEVER):
                    self.longer[token[:end]] = rank
        self.edges: dict[bytes, tuple[tuple, list]] = {}
        self.states: dict[tuple, dict] = {}
        self.forget()

    def __del__(self):
        for state in self.states.values():
            state.clear()       # states lead to each other in circles, which would keep them alive

    def forget(self) -> None:
        for state in self.states.values():
            state.clear()
        self.made = 0
        self.states = {}
        self.start = self.state((((), (), b""),))

    def edges_of(self, token: bytes) -> tuple[tuple, list]:
        """The token's border, and the parts at its left edge, each with the rank that ends it."""
        found = self.edges.get(token)
        if found is None:
            parts, right, left = [token[i:i + 1] for i in range(len(token))], [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            right.append((token, NEVER))
            border = tuple((part, until, False) for part, until in right if self.longer.get(part, NEVER) < until)
            found = self.edges[token] = border, [*left, (token, NEVER)]
        return found

    def stays_apart(self, border: tuple, token: bytes) -> bool:
        """Whether no merge crosses from a border into the token after it."""
        starts, ranks = self.edges_of(token)[1], self.ranks.get
        for part, until, _ in border:
            for start, until_start in starts:
                rank = ranks(part + start)
                if rank is not None and rank < until and rank <= until_start:
                    return False
        return True

    def narrow(self, border: tuple, reading: bytes) -> tuple:
        """The parts of a border that could merge with a token that begins with ``reading``.

        Shorter beginnings were looked at before: a part that can merge with one of them is marked and stays.
        """
        kept = []
        for entry in border:
            part, until, merges = entry
            if merges:
                kept.append(entry)
            elif self.ranks.get(part + reading, NEVER) < until:
                kept.append((part, until, True))
            elif self.longer.get(part + reading, NEVER) < until:
                kept.append(entry)
        return tuple(kept)

    def state(self, paths: tuple) -> dict:
        """The state of a set of open paths: (border before the next token, ids pending, bytes read of the next)."""
        found = self.states.get(paths)
        if found is None:
            ends = [pending for _, pending, reading in paths if not reading]
            found = self.states[paths] = {END: ends[0] if ends else (), PATHS: paths}
        return found

    def step(self, state: dict, byte: int) -> tuple[tuple[int, ...], dict]:
        """Ids agreed on after one more byte, and the next state."""
        paths, one = [], bytes((byte,))
        for border, pending, reading in state[PATHS]:
            longer = reading + one
            if longer in self.longer:
                paths.append((border and self.narrow(border, longer), pending, longer))
            rank = self.ranks.get(longer)
            if rank is not None and (not border or self.stays_apart(border, longer)):
                paths.append((self.edges_of(longer)[0], (*pending, rank), b""))
        agreed = paths[0][1]
        for _, pending, _ in paths:
            if not agreed:
                break
            while pending[:len(agreed)] != agreed:
                agreed = agreed[:-1]
        if agreed:
            paths = [(border, pending[len(agreed):], reading) for border, pending, reading in paths]
        found = state[byte] = agreed, self.state(tuple(paths))
        self.made += 1
        return found

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        if self.made >= MAX_STEPS:
            self.forget()
        out, state = [], self.start
        for byte in piece:
            agreed, state = state.get(byte) or self.step(state, byte)
            if agreed:
                out += agreed
        out += state[END]
        return out


class Codec:
    """Encodes whole texts and decodes ids; ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.pieces = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}       # pieces seen lately, and those seen before them
        self.older: dict[str, bytes] = {}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token

    def encode_piece(self, piece: str) -> bytes:
        ids = self.known.get(piece) or self.older.get(piece)
        if ids is None:
            tokens = self.transducer.encode(piece.encode())
            ids = pack(f"<{len(tokens)}I", *tokens)
        if len(piece) <= LONG_PIECE:
            if len(self.known) >= REMEMBERED // 2:
                self.older, self.known = self.known, {}
            self.known[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        known, encode = self.known.get, self.encode_piece
        return b"".join([known(piece) or encode(piece) for piece in self.pieces(text or "")])

    def decode_bytes(self, ids: bytes) -> Iterator[bytes]:
        """The text's bytes, some thousand tokens at a time."""
        for at in range(0, len(ids), 4 * DECODE_TOKENS):
            tokens = np.frombuffer(ids[at:at + 4 * DECODE_TOKENS], "<u4").tolist()
            yield b"".join([self.bytes_of[i] for i in tokens])


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text from chunks of UTF-8 that may end inside a character; malformed bytes become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield decoder.decode(chunk)
    yield decoder.decode(b"", final=True)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_tokens(docs: DataFrame, text: str = "text", rank_file: str | None = None, digests: bool = False) -> DataFrame:
    """``docs`` with columns for the tokens of each text; their names grow a ``_`` where ``docs`` has such columns.

    Malformed bytes in a text are read as U+FFFD.

    Adds ``n_tokens`` with ``token_ids`` and ``exact`` (whether the ids decode to
    the text), or with ``ids_sha256`` and ``decoded_sha256``.  The driver reads
    ``rank_file``; the ranks (about a megabyte) travel with the tasks.  Rows are
    handed on ``ROWS`` at a time, so a task holds the tokens of few texts at once.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": read_ranks(rank_file or default_rank_file())})
    added = {"n_tokens": "long", **({"ids_sha256": "string", "decoded_sha256": "string"} if digests
                                    else {"token_ids": "array<int>", "exact": "boolean"})}
    added = {free_name(docs, name): kind for name, kind in added.items()}
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(),
             "array<int>": pa.list_(pa.field("element", pa.int32()))}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps the broadcast value over its tasks, and with it the codec it has built.
        codec = shared.value.get("codec") or shared.value.setdefault("codec", Codec(shared.value["ranks"]))
        for batch in batches:
            gc.freeze()     # spares the collector the transducer's many small objects
            for at in range(0, len(batch), ROWS):
                part, rows = batch.slice(at, ROWS), []
                for value in part.column(text).cast(pa.binary()):
                    body = value.as_py() or b""
                    ids, whole = codec.encode(body.decode(errors="replace")), hashlib.sha256()
                    for piece in decode_stream(codec.decode_bytes(ids)):
                        whole.update(piece.encode())
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), whole.hexdigest()) if digests else
                                (len(ids) // 4, np.frombuffer(ids, "<i4"), whole.digest() == hashlib.sha256(body).digest()))
                new = [pa.array(column, kinds[kind]) for column, kind in zip(zip(*rows), added.values())]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *added])
        gc.unfreeze()       # the worker process goes on to other work, which may need this memory

    new_fields = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items())).fields
    return docs.mapInArrow(add, StructType([*docs.schema.fields, *new_fields]))


def text_of(ids: Column, rank_file: str | None = None) -> Column:
    """The text that an array of token ids stands for; null for null."""
    shared = SparkSession.active().sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(shared.value)
        for batch in batches:
            yield pd.Series([None if x is None else "".join(decode_stream(codec.decode_bytes(x.astype("<u4").tobytes())))
                             for x in batch], dtype=object)

    return decoded(ids)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_tokens(docs, digests=True).drop("text")
