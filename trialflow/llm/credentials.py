"""Secret scans: fixed patterns, and formats inferred from known credentials.

Credentials found by the fixed patterns serve as labelled examples.  Their
prefix tree is folded into a probabilistic automaton by merging states whose
futures do not differ significantly (the ALERGIA rule); ordinary long words
give a second automaton.  Every further long run of credential characters is
scored by both, and those that read like a known format are reported too.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import stored

#: Kinds in reporting order, with the least length of the part that counts.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "format")
MIN_VALUE = 12
#: Runs that the inferred formats are asked about.
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_VALUE},}}")
#: Mean log2 probability of characters drawn evenly from 64: no format reads worse.
RANDOM = -6.0
#: Character classes that the automata read, with their number of characters.
_CLASSES = {"0": 10, "a": 6, "g": 20, "A": 6, "G": 20}
_CLASS_OF = str.maketrans(
    {c: k for k, cs in {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in cs}
)


def fixed_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every match of the fixed patterns."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


class FormatAutomaton:
    """Probabilistic automaton folded from the prefix tree of examples."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.flow: list[dict[str, int]] = [{}]
        self.ends = [0]
        for example in examples:
            at = 0
            for c in example.translate(_CLASS_OF):
                self.flow[at][c] = self.flow[at].get(c, 0) + 1
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    self.flow.append({})
                    self.ends.append(0)
                at = self.next[at][c]
            self.ends[at] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._fold()

    def _visits(self, s: int) -> int:
        return self.ends[s] + sum(self.flow[s].values())

    def _differ(self, f1: int, n1: int, f2: int, n2: int) -> bool:
        return n1 > 0 < n2 and abs(f1 / n1 - f2 / n2) > self.bound * (n1**-0.5 + n2**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        """No significant difference between the futures of two states."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            na, nb = self._visits(a), self._visits(b)
            if self._differ(self.ends[a], na, self.ends[b], nb):
                return False
            for c in {*self.flow[a], *self.flow[b]}:
                if self._differ(self.flow[a].get(c, 0), na, self.flow[b].get(c, 0), nb):
                    return False
                if c in self.next[a] and c in self.next[b]:
                    pairs.append((self.next[a][c], self.next[b][c]))
        return True

    def _merge(self, a: int, b: int) -> None:
        """Fold the tree below ``b`` into state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for c, n in self.flow[b].items():
                self.flow[a][c] = self.flow[a].get(c, 0) + n
                if c in self.next[a]:
                    pairs.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _fold(self) -> None:
        kept, fringe = [0], [(0, c) for c in sorted(self.next[0])]
        while fringe:
            parent, c = fringe.pop(0)
            state = self.next[parent][c]
            if state in kept:
                continue
            for into in kept:
                if self._compatible(into, state):
                    self.next[parent][c] = into
                    self._merge(into, state)
                    break
            else:
                kept.append(state)
            fringe = [(s, c) for s in kept for c in sorted(self.next[s]) if self.next[s][c] not in kept]
        self.kept = kept

    def score(self, text: str) -> float:
        """Mean log2 probability per character; a character that the format
        never shows at its place costs as much as one in a thousand."""
        at, total = 0, 0.0
        for c in text.translate(_CLASS_OF):
            n = self.flow[at].get(c, 0) if at is not None else 0
            total += math.log2(n / self._visits(at) / _CLASSES.get(c, 1)) if n else -10.0
            at = self.next[at].get(c, at) if at is not None else None
        return total / max(1, len(text))


def uncovered_runs(text: str, spans: list[tuple[int, str, int]]) -> Iterator[re.Match[str]]:
    """The candidates in ``text`` that overlap none of its ``spans`` (by start)."""
    at, reach = 0, 0
    for run in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < run.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= run.start():
            yield run


class CredentialFormats:
    """Known formats against ordinary words, with the score that a format
    gives to nearly all of its own examples as the bar for new ones."""

    def __init__(self, credentials: list[str], ordinary: list[str]):
        self.format = FormatAutomaton(credentials) if credentials else None
        if self.format:
            self.ordinary = FormatAutomaton(ordinary)
            # Either half is scored by what the other one teaches.
            halves = [credentials[::2], credentials[1::2] or credentials]
            own = sorted(s for learn, ask in (halves, halves[::-1]) for s in map(FormatAutomaton(learn).score, ask))
            self.bar = max(own[len(own) // 50], RANDOM)

    def matches(self, run: str) -> bool:
        if self.format is None or not any(c.isdigit() for c in run):
            return False
        score = self.format.score(run)
        return score >= self.bar and (not self.ordinary.next[0] or score > self.ordinary.score(run))

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        """Fixed matches, and runs outside of them that read like a credential."""
        found = fixed_spans(text)
        if self.format is not None:
            found += [(m.start(), "format", m.end()) for m in uncovered_runs(text, found) if self.matches(m[0])]
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def learn_formats(docs: DataFrame, text: str = "text", examples: int = 400) -> CredentialFormats:
    """Infer the credential formats of a corpus.

    All texts are searched for examples.  Of the different values of either class,
    the ``examples`` with the least hashes are used, or all if there are fewer.
    """

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, plain = {}, {}

        def add(values: dict[str, int], new: Iterable[str]) -> None:
            values.update((v, xxhash.xxh64_intdigest(v) >> 1) for v in new)
            if len(values) > 20 * examples:
                least = heapq.nsmallest(examples, values.items(), key=lambda x: (x[1], x[0]))
                values.clear()
                values.update(least)

        for batch in batches:
            for t in batch["text"]:
                spans = fixed_spans(t or "")
                add(known, [ASSIGN.match(t, s)[2] if kind == "assign" else t[s:e] for s, kind, e in spans])
                add(plain, [m[0] for m in uncovered_runs(t or "", spans)])
        rows = [(v, h, secret) for values, secret in ((known, True), (plain, False)) for v, h in values.items()]
        yield pd.DataFrame(rows, columns=["value", "hash", "secret"]).astype({"value": str, "hash": "int64", "secret": bool})

    found = stored(docs.select(F.col(text).alias("text")).mapInPandas(collect, "value string, hash long, secret boolean"), "credential-examples")
    pick = lambda secret: [r.value for r in found.where(F.col("secret") == secret).distinct().orderBy("hash", "value").limit(examples).collect()]
    return CredentialFormats(pick(True), pick(False))


def secret_spans(docs: DataFrame, text: str = "text", formats: CredentialFormats | None = None) -> DataFrame:
    """``docs`` with ``secrets``: array of (kind, start, end) in code points, by
    start and then by kind.  Null and empty texts have none.  Texts are read
    whole, and every row returns once, with all its columns.  A column called
    ``secrets`` is replaced.
    """
    formats = formats or learn_formats(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for s, k, e in shared.value.spans(t or "")], na_action=None)

    return docs.withColumn("secrets", scan(F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", formats: CredentialFormats | None = None) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mask``; overlapping
    spans get one mask.  Texts without credentials, null ones included, stay."""
    formats = formats or learn_formats(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            out, done = [], 0
            for start, _, end in shared.value.spans(t or ""):
                if start >= done:
                    out += [t[done:start], mask]
                done = max(done, end)
            return "".join(out) + t[done:] if out else t

        return texts.map(one, na_action=None)

    return docs.withColumn(text, hide(F.col(text)))
