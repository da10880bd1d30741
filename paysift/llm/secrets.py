"""Find secrets in texts with regular expressions behind a trigram index.

From each rule's expression a Boolean query over trigrams is derived: strings
that every match contains, of which some alternative must be there with all its
trigrams.  For each block of documents, posting sets of the rules' trigrams are
built, the queries select candidates by union and intersection, and only these
are searched.  Rules without a mandatory trigram search every text.

Offsets count code points.  Null and empty texts have no secrets.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paysift.session import ship_package

_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """kind, the expression, and what a match must satisfy besides."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    keep: Callable[[re.Match], bool] | None = field(default=None, compare=False)


#: In the order in which kinds are listed at equal starts.
RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, lambda m: len(m[2]) >= 6),
    Rule("access", r"AKIA[A-Z0-9]+", keep=lambda m: m.end() - m.start() >= 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _strings(items) -> tuple[list[set[str]], set[str] | None]:
    """(sets of which each match contains a member, all the strings matched if they are few)."""
    clauses: list[set[str]] = []
    run, whole = {""}, True
    for code, arg in items:
        own: set[str] | None = None
        if code is op.LITERAL:
            own = {chr(arg)}
        elif code is op.IN and all(c is op.LITERAL for c, _ in arg):
            own = {chr(x) for _, x in arg}
        elif code is op.SUBPATTERN:
            inner, own = _strings(arg[3])
            clauses += inner
        elif code is op.BRANCH:
            parts = [_strings(x)[1] for x in arg[1]]
            own = None if None in parts else set().union(*parts)
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, body = arg
            inner, once = _strings(body)
            clauses += inner if least else []
            own = {""} | once if (least, most) == (0, 1) and once else None
        elif code is op.AT:
            own = {""}
        if own is not None and len(run) * len(own) <= _ALTERNATIVES:
            run = {a + b for a in run for b in own}
        else:
            clauses.append(run)
            run, whole = own or {""}, False
    return [*clauses, run], run if whole else None


def trigram_query(rule: Rule) -> list[list[frozenset[bytes]]]:
    """All of: any of: all of these trigrams (in lower case).  Empty if a match need hold none."""
    query = []
    for strings in _strings(_parser.parse(rule.pattern, rule.flags))[0]:
        raw = [s.lower().encode() for s in strings]
        if raw and min(map(len, raw)) >= 3:
            query.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(set(raw))])
    return query


class Scanner:
    def __init__(self, rules: list[Rule]):
        self.rules = [(r, re.compile(r.pattern, r.flags), trigram_query(r)) for r in rules]
        grams = sorted({g for _, _, q in self.rules for any_of in q for all_of in any_of for g in all_of})
        self.number = {g: i for i, g in enumerate(grams)}
        self.place = np.zeros(1 << 24, np.int16)
        for g, i in self.number.items():
            self.place[int.from_bytes(g, "big")] = i + 1

    def postings(self, texts: list[str]) -> np.ndarray:
        """For each trigram of the rules, which of the texts hold it."""
        raw = [t.encode().lower() for t in texts]
        found = np.zeros((len(self.number) + 1, len(texts)), bool)
        data = np.frombuffer(b"\0\0".join(raw) + b"\0\0", np.uint8)
        code = data.astype(np.uint32)
        which = self.place[code[:-2] << 16 | code[1:-1] << 8 | code[2:]]
        at = np.flatnonzero(which)
        ends = np.cumsum([len(r) + 2 for r in raw])
        found[which[at] - 1, np.searchsorted(ends, at, side="right")] = True
        return found

    def candidates(self, query: list, found: np.ndarray) -> np.ndarray:
        hit = np.ones(found.shape[1], bool)
        for any_of in query:
            hit &= np.any([found[[self.number[g] for g in all_of]].all(axis=0) for all_of in any_of], axis=0)
        return np.flatnonzero(hit)

    def __call__(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of each text's secrets, by start and then in the rules' order."""
        out: list[list] = [[] for _ in texts]
        found = self.postings(texts)
        for n, (rule, pattern, query) in enumerate(self.rules):
            for i in self.candidates(query, found).tolist():
                out[i] += [(m.start(), n, m.end()) for m in pattern.finditer(texts[i]) if rule.keep is None or rule.keep(m)]
        return [[(self.rules[n][0].kind, a, b) for a, n, b in sorted(spans)] for spans in out]


def find_secrets(spark: SparkSession, text: Column, rules: list[Rule] = RULES, block_chars: int = 4 << 20) -> Column:
    """The secrets of each text as an array of (kind, start, end)."""
    ship_package(spark)

    @F.arrow_udf(SPANS)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = Scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found, block, size = [], [], 0
            for text in batch:
                block.append(text.as_py())
                size += len(block[-1])
                if size > block_chars:
                    found += scan(block)
                    block, size = [], 0
            found += scan(block) if block else []
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], kind)
    return run(F.coalesce(text, F.lit("")))
