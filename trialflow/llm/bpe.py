"""Byte-pair encoding by a deterministic tokenization automaton.

The automaton reads tokens.  Its states are named after the token read last,
and every accepted path is the one tokenization that applying the merges in
order would give.  It is built merge by merge: the gadget of merge ``u v``
cuts the arc ``v`` out of state ``u`` and adds an arc ``uv`` wherever ``u``
then ``v`` could be read, into a state that starts with the arcs of ``v``.

Nearly all of the states x tokens arcs survive, so the table does not list
them.  It holds each arc's parent in the construction instead, and an arc is
worked out from its merge gadgets when a text first needs it, then kept.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: How byte-level vocabularies part a text before any merge.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER, _ALWAYS = -1, 1 << 60
#: Pieces and arcs that a worker remembers before it starts anew.
_REMEMBERED = 500_000


def byte_letters() -> dict[str, int]:
    """The printable stand-in that byte-level vocabulary files use per byte:
    printable Latin-1 characters stand for themselves, the rest follow 255."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> dict:
    """Token bytes, merges in order and special tokens of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    as_bytes = lambda token: bytes(letters[c] for c in token)
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    return {
        "tokens": {as_bytes(t): i for t, i in spec["model"]["vocab"].items()},
        "merges": [(as_bytes(a), as_bytes(b)) for a, b in merges],
        "special": {t["content"]: t["id"] for t in spec.get("added_tokens", [])},
    }


class TokenAutomaton:
    """The automaton of one vocabulary, with encoding and decoding."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.tokens, self.special = tokens, special
        self.labels = {i: t for t, i in tokens.items()} | {i: t.encode() for t, i in special.items()}
        self.longest = max(map(len, tokens), default=1)
        self.born = dict.fromkeys(tokens.values(), _NEVER)
        self.halves: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for at, (a, b) in enumerate(merges):
            u, v, w = tokens[a], tokens[b], tokens[a + b]
            self.cut.setdefault((u, v), at)
            if w not in self.halves:
                self.halves[w], self.born[w] = (u, v), at
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.arcs: dict[tuple[int, int], int] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.whole = {t: i for t, i in tokens.items() if self._reachable(i)}

    def cut_at(self, state: int, token: int) -> int:
        """The merge that cuts arc ``token`` out of ``state``: ``_ALWAYS`` if
        none does, ``_NEVER`` if the arc was not there to begin with."""
        found = self.arcs.get((state, token))
        if found is None:
            s, t = self.born[state], self.born[token]
            if s == t == _NEVER:
                there = True
            elif s >= t:  # the state began with the arcs of its right half
                there = self.cut_at(self.halves[state][1], self.halves[token][0] if s == t else token) >= s
            else:  # the arc was added beside that of its left half
                there = self.cut_at(state, self.halves[token][0]) > t
            found = self.cut.get((state, token), _ALWAYS) if there else _NEVER
            self.arcs[state, token] = found
        return found

    def read_piece(self, piece: bytes) -> tuple[int, ...]:
        """Follow the automaton over one piece: the longest token whose arc
        exists comes first; a dead end steps back to the next shorter one."""
        get, arcs, size = self.whole.get, self.arcs, len(piece)
        whole = get(piece)
        if whole is not None:
            return (whole,)
        path: list[int] = []
        starts, dead = [], set()
        state, at, end = None, 0, min(size, self.longest)
        while at < size:
            while end > at:
                token = get(piece[at:end])
                if token is not None and (not dead or (token, end) not in dead):
                    if state is None or (arcs.get((state, token)) or self.cut_at(state, token)) == _ALWAYS:
                        break
                end -= 1
            if end > at:
                path.append(token)
                starts.append(at)
                state, at, end = token, end, min(size, end + self.longest)
            elif path:
                dead.add((path.pop(), at))
                end, at = at - 1, starts.pop()
                state = path[-1] if path else None
            else:
                raise ValueError("the vocabulary lacks a byte of the text")
        return tuple(path)

    def _reachable(self, token: int) -> bool:
        """Whether merging ever yields the token as a whole."""
        if self.born[token] == _NEVER:
            return len(self.labels[token]) == 1
        u, v = self.halves[token]
        return self.cut_at(u, v) == self.born[token] and self._reachable(u) and self._reachable(v)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of special tokens become those."""
        ids: list[int] = []
        at = 0
        for special in self.specials.finditer(text) if self.specials else ():
            self._encode_plain(text[at : special.start()], ids)
            ids.append(self.special[special.group()])
            at = special.end()
        self._encode_plain(text[at:] if at else text, ids)
        return np.array(ids, "<u4")

    def _encode_plain(self, text: str, ids: list[int]) -> None:
        known = self.known
        for piece in self.pieces.findall(text):
            found = known.get(piece)
            if found is None:
                if len(known) >= _REMEMBERED:
                    known.clear()
                if len(self.arcs) >= 4 * _REMEMBERED:
                    self.arcs.clear()
                found = self.read_piece(piece.encode())
                if len(piece) <= 64:
                    known[piece] = found
            ids += found

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs, joined."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


_BUILT: dict[str, TokenAutomaton] = {}


def _worker_automaton(name: str, shared) -> TokenAutomaton:
    """The worker's automaton, built once and kept for its later tasks."""
    if name not in _BUILT:
        _BUILT.clear()
        _BUILT[name] = TokenAutomaton(**shared.value)
    return _BUILT[name]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", digests: bool = False) -> DataFrame:
    """Encode every whole text: ``key`` and its ``ids``.

    With ``digests`` the ids are also decoded again, and the result holds
    ``n_tokens`` and the SHA-256 of the ids (little-endian unsigned 32-bit)
    and of the decoded text in place of the ids.  Null and empty texts have no
    ids.  Repeated rows and null keys return as they are.  ``vocabulary`` is
    the file of a byte-level BPE vocabulary, read once on the driver; its size
    does not depend on the data.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    key_type = to_arrow_type(rows.schema["key"].dataType)

    name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _worker_automaton(name, shared)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [automaton.encode(t.as_py() or "") for t in part["text"]]
                out = {"key": part["key"].cast(key_type)}
                if digests:
                    digest = lambda data: hashlib.sha256(data).hexdigest()
                    out["n_tokens"] = pa.array([len(x) for x in ids], pa.int64())
                    out["ids_sha256"] = pa.array([digest(x.tobytes()) for x in ids], pa.string())
                    out["decoded_sha256"] = pa.array([digest(automaton.decode(x).encode()) for x in ids], pa.string())
                else:
                    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    out["ids"] = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))
                yield pa.record_batch(out)

    kind = rows.schema["key"].dataType.simpleString()
    values = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    return rows.mapInArrow(run, f"key {kind}, {values}").withColumnRenamed("key", key)
