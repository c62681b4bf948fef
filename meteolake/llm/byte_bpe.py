"""Byte-level BPE encoding and decoding.

The merge ranks are compiled into a finite-state transducer.  Its underlying automaton is nondeterministic: a thread
is the trie node of the bytes read since some token ended.  The bytes of all live threads are endings of those of the
longest one, so that one's node names the whole set, and the deterministic moves between such sets are built when they
are first taken.  A token may follow another only if encoding their joined bytes gives just these two tokens, which
leaves one token that can end at every byte.  Tokens are emitted once all live threads agree on them, so what is held
back doesn't grow with the text.

Decoding joins the bytes of the tokens and passes them through an incremental UTF-8 decoder, which holds back a
character until its last byte arrives.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import small_batches, whole_text
from meteolake.session import spread_for_parallelism

# Contractions, letters, digits and other signs, each with an optional space before, then runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ROOT = 0
_NO_TOKEN = -1
_NEVER = 1 << 62
_MAX_MOVES = 2_000_000
_MAX_PAIRS = 1_000_000
_MAX_PIECES = 600_000
_LOOKAHEAD = 1024
_LONG_PIECE = 200
_DECODE_CHUNK = 4096


def installed_ranks() -> str:
    """Path of the multilingual rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class BpeTransducer:
    """Encodes byte strings by merge ranks, building deterministic moves as they are taken."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.moves: dict[int, int] = {}
        self.entries = [0]  # the move by which the trie reaches each node
        self.depths = [0]
        token_at = {}
        for token, rank in ranks.items():
            node = _ROOT
            for depth, byte in enumerate(token, 1):
                entry = node << 8 | byte
                node = self.moves.setdefault(entry, len(self.entries))
                if node == len(self.entries):
                    self.entries.append(entry)
                    self.depths.append(depth)
            token_at[node] = rank
        self.token_at = token_at
        self.shorter: dict[int, int] = {_ROOT: _ROOT}
        self.endings: list[tuple[tuple[int, int, int], ...] | None] = [None] * len(self.entries)
        self.pairs: dict[int, bool] = {}
        self.edges: dict[tuple[bytes, int], tuple | None] = {}

    def _parts(self, piece: bytes, at_least: int) -> list[bytes]:
        """Merge the neighbours with the lowest rank again and again, down to ``at_least`` parts."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        ranks, never = self.ranks, float("inf")
        while len(parts) > at_least:
            rank, at = min((ranks.get(parts[i] + parts[i + 1], never), i) for i in range(len(parts) - 1))
            if rank == never:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def merge(self, piece: bytes) -> list[int]:
        """Encode by repeated merging of the neighbours with the lowest rank; the rule that the transducer follows."""
        return [self.ranks[part] for part in self._parts(piece, 1)]

    def _edge(self, token: bytes, side: int) -> tuple[tuple[bytes, int], ...] | None:
        """How a token grows at its first (side 0) or last (side -1) byte while it is merged.

        Each stage has its bytes and the rank of the merge that ends it.  None if the token's own bytes are not merged
        into it.
        """
        known = self.edges.get((token, side))
        if known is None and (token, side) not in self.edges:
            if len(token) == 1:
                known = ((token, _NEVER),)
            else:
                halves = self._parts(token, 2)
                inner = self._edge(halves[side], side) if len(halves) == 2 else None
                known = inner and (*inner[:-1], (halves[side], self.ranks[token]), (token, _NEVER))
            self.edges[token, side] = known
        return known

    def _follows(self, last: int, token: int) -> bool:
        """Find out and note whether encoding the joined bytes of the two tokens gives just these two."""
        if len(self.pairs) > _MAX_PAIRS:
            self.pairs.clear()
        follows = self.pairs[last + 1 << 32 | token] = self._stay_apart(last, token)
        return follows

    def _stay_apart(self, last: int, token: int) -> bool:
        """Follow both tokens as they grow towards each other: they stay apart if no merge across comes first.

        Ranks rise as a token grows, because its parts had to exist before it.  Of equal ranks the leftmost merges
        first.
        """
        right = self._edge(self.token_bytes[token], 0)
        if last == _NO_TOKEN or right is None:
            return right is not None
        left = self._edge(self.token_bytes[last], -1)
        i = j = 0
        while True:
            (before, left_ends), (after, right_ends) = left[i], right[j]
            across = self.ranks.get(before + after, _NEVER)
            if across < left_ends and across <= right_ends and across != _NEVER:
                return False
            if left_ends == right_ends == _NEVER:
                return True
            if left_ends <= right_ends:
                i += 1
            else:
                j += 1

    def _move(self, node: int, byte: int) -> int:
        """The longest thread that is live after one more byte."""
        target = self.moves.get(node << 8 | byte)
        if target is None:
            target = self._move(self._next_shorter(node), byte)
            if len(self.moves) < _MAX_MOVES:
                self.moves[node << 8 | byte] = target
        return target

    def _next_shorter(self, node: int) -> int:
        """The longest of the other threads that are live together with a node."""
        known = self.shorter.get(node)
        if known is None:
            parent, byte = self.entries[node] >> 8, self.entries[node] & 255
            known = self.shorter[node] = _ROOT if parent == _ROOT else self._move(self._next_shorter(parent), byte)
        return known

    def _endings(self, node: int) -> tuple[tuple[int, int, int], ...]:
        """Tokens that a thread may finish at a node, the longest first: token, length and its half of a pair's key."""
        known = self.endings[node]
        if known is None:
            known = () if node == _ROOT else self._endings(self._next_shorter(node))
            token = self.token_at.get(node)
            if token is not None:
                known = ((token, self.depths[node], token + 1 << 32), *known)
            self.endings[node] = known
        return known

    def _emit(self, last: list[tuple[int, int, int]], threads: int) -> list[int]:
        """Take the tokens out of ``last`` on which the readings that end at its last ``threads`` places agree."""
        places = set(range(max(0, len(last) - threads), len(last)))
        while len(places) > 1:
            place = max(places)
            places.remove(place)
            places.add(place - last[place][1])
        agreed = places.pop()
        ids = self._reading(last, agreed)
        del last[:agreed]
        return ids

    @staticmethod
    def _reading(last: list[tuple[int, int, int]], place: int) -> list[int]:
        """The tokens that end at a place and before it."""
        ids = []
        while place:
            token, length, _ = last[place]
            ids.append(token)
            place -= length
        ids.reverse()
        return ids

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text."""
        moves, endings, pairs = self.moves.get, self.endings, self.pairs.get
        node, ids = _ROOT, []
        last = [(_NO_TOKEN, 0, 0)]  # the token that ends at each place since the tokens emitted so far
        for start in range(0, len(piece), _LOOKAHEAD):
            if start:
                ids += self._emit(last, self.depths[node] + 1)
            for byte in piece[start:start + _LOOKAHEAD]:
                target = moves(node << 8 | byte)
                node = self._move(node, byte) if target is None else target
                for ending in endings[node] or self._endings(node):
                    token, length, _ = ending
                    before = last[-length]
                    follows = pairs(before[2] | token)
                    if follows or follows is None and self._follows(before[0], token):
                        last.append(ending)
                        break
        return ids + self._reading(last, len(last) - 1)


class PieceCodes(dict):
    """Token ids of pieces of text as little-endian unsigned 32-bit integers, encoded when first asked for."""

    def __init__(self, transducer: BpeTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        if len(self) > _MAX_PIECES:
            self.clear()
        ids = self.transducer.encode(piece.encode())
        code = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= _LONG_PIECE:
            self[piece] = code
        return code


class _Codes:
    """Piece codes of the rank file last used by this Python worker, so tasks that follow start warm."""

    content: bytes | None = None
    pieces: PieceCodes | None = None

    @classmethod
    def of(cls, content: bytes) -> PieceCodes:
        if cls.content != content:
            cls.content, cls.pieces = content, PieceCodes(BpeTransducer(parse_ranks(content)))
        return cls.pieces


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode whole texts: doc_id, n_tokens and ids, the token ids as little-endian unsigned 32-bit integers.

    Every match of ``pattern`` is encoded by itself, without special tokens.  A NULL or empty text has no tokens;
    bytes that are not valid UTF-8 are read as the replacement character.  Rows that repeat are encoded each.  The
    rank file is read on the driver and sent to the executors; it must give a rank to every single byte.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).alias("doc_id"), F.make_valid_utf8(whole_text(text_col)).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, find = _Codes.of(ranks.value).__getitem__, regex.compile(pattern).findall
        for batch in small_batches(batches):
            ids = [b"".join(map(code, find(text.as_py()))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return spread_for_parallelism(texts).mapInArrow(scan, f"doc_id {id_type}, n_tokens long, ids binary")


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text of a stream of token bytes; a character that is cut off at the end of a chunk comes with the next one."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for chunk in chunks:
        yield decoder.decode(chunk)
    yield decoder.decode(b"", final=True)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn the ids of ``encode_texts`` back into text: doc_id, n_tokens, ids and text.

    NULL ids give a NULL text.  Bytes that are not valid UTF-8 come out as the replacement character.
    """
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in parse_ranks(ranks.value).items()}.__getitem__

        def text(ids: bytes | None) -> str | None:
            if ids is None:
                return None
            numbers = np.frombuffer(ids, "<u4").tolist()
            return "".join(decode_stream(b"".join(map(token, numbers[start:start + _DECODE_CHUNK]))
                                         for start in range(0, len(numbers), _DECODE_CHUNK)))

        for batch in small_batches(batches):
            texts = pa.array([text(ids.as_py()) for ids in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "n_tokens", "ids", "text"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    wanted = encoded.select(F.col(id_col).alias("doc_id"), "n_tokens", F.col(ids_col).alias("ids"))
    return wanted.mapInArrow(scan, f"doc_id {id_type}, n_tokens long, ids binary, text string")
