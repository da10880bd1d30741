"""Identify the language of texts with character models under interpolated Kneser-Ney smoothing.

Words are padded and cut into 4-grams.  Each order of the model is an array of
sorted n-gram hashes with one column of log probabilities for each language.  A
text gets the language with the lowest cross-entropy per character, and is
rejected if that entropy is far above what the language's own texts show.

Training uses a bounded sample of labelled texts (`sample_chars` characters for
each language, whole texts drawn by a hash); all counting is done by Spark.  Up
to `FIRST_TEXTS` texts of each language are always among them.
Texts that are null or have no letter get the language `und` and are rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.session import ship_package

ORDER = 4
UNKNOWN = "und"
#: Characters of labelled text for each language that the model is fitted on.
SAMPLE_CHARS = 3_000_000
#: At most so many different texts of each language are sure to be trained on, whatever their length.
FIRST_TEXTS = 8
GROUP_CHARS = 2 << 20
_EDGE, _DISCOUNT = "\u0002", 0.75
_CACHE_WORDS = 300_000
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
RESULT = "language string, score double, bits_per_char double, rejected boolean"


@dataclass(frozen=True)
class Model:
    """grams[n-1], log_p[n-1]: the n-grams' hashes and their log probabilities, a column for
    each language.  contexts[n-1], log_backoff[n-1]: the same for the (n-1)-gram contexts."""

    languages: list[str]
    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_backoff: list[np.ndarray]
    unseen: float
    usual: np.ndarray  # by language: mean bits per character, and how far they may lie above it
    slack: np.ndarray


def _hashes(chars: np.ndarray) -> np.ndarray:
    """Hashes of rows of code points."""
    h = np.full(len(chars), _U(chars.shape[1] + 1))
    for column in chars.T:
        h = (h ^ column.astype(_U)) * _BASE
        h ^= h >> _U(31)
    return h


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted hashes in a sorted array, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def build_model(counts: pd.DataFrame) -> Model:
    """counts: lang, gram (4 characters), n."""
    languages = sorted(counts["lang"].unique())
    column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    chars = np.array([[ord(c) for c in g] for g in counts["gram"]], np.int64).reshape(-1, ORDER)
    keys, row = np.unique(_hashes(chars), return_inverse=True)
    shown = np.zeros((len(keys), ORDER), np.int64)
    shown[row] = chars
    table = np.zeros((len(keys), len(languages)))
    np.add.at(table, (row, column), counts["n"].to_numpy())
    levels = [(keys, shown, table)]
    for _ in range(ORDER - 1):  # a shorter n-gram counts as often as different characters precede it
        _, longer, table = levels[-1]
        keys, first, row = np.unique(_hashes(longer[:, 1:]), return_index=True, return_inverse=True)
        follow = np.zeros((len(keys), len(languages)))
        np.add.at(follow, row, table > 0)
        levels.append((keys, longer[first, 1:], follow))
    grams, log_p, contexts, log_backoff = [], [], [], []
    lower, size = None, len(levels[-1][0]) + 1
    for keys, chars, table in reversed(levels):
        context_keys, row = np.unique(_hashes(chars[:, :-1]), return_inverse=True)
        total, kinds = (np.zeros((len(context_keys), len(languages))) for _ in range(2))
        np.add.at(total, row, table)
        np.add.at(kinds, row, table > 0)
        backoff = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        below = 1 / size if lower is None else lower[1][_lookup(lower[0], _hashes(chars[:, 1:]))[0]]
        p = np.maximum(table - _DISCOUNT, 0) / np.maximum(total, 1)[row] + backoff[row] * below
        lower = keys, p
        grams.append(keys)
        log_p.append(np.log2(p))
        contexts.append(context_keys)
        log_backoff.append(np.log2(backoff))
    n = len(languages)
    return Model(languages, grams, log_p, contexts, log_backoff, -np.log2(size), np.zeros(n), np.full(n, np.inf))


def word_scores(model: Model, words: list[str]) -> np.ndarray:
    """For each word: log2 probability in each language, then the number of characters scored."""
    padded = [_EDGE * (ORDER - 1) + w + _EDGE for w in words]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded)) - ORDER + 1
    word = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(word)) + word * (ORDER - 1)
    window = np.stack([chars[at + i] for i in range(ORDER)], axis=1)
    total = np.zeros((len(at), len(model.languages)))
    rest = np.arange(len(at))
    for n in range(ORDER, 0, -1):
        place, there = _lookup(model.grams[n - 1], _hashes(window[rest, ORDER - n:]))
        total[rest[there]] += model.log_p[n - 1][place[there]]
        rest = rest[~there]
        place, there = _lookup(model.contexts[n - 1], _hashes(window[rest, ORDER - n:-1]))
        total[rest[there]] += model.log_backoff[n - 1][place[there]]
    total[rest] += model.unseen
    out = np.zeros((len(words), total.shape[1] + 1))
    first = np.cumsum(sizes) - sizes
    if len(words):
        out[:, :-1] = np.add.reduceat(total, first, axis=0)
        out[:, -1] = sizes
    return out


class Identifier:
    """Scores texts word by word and remembers the words it has scored, up to a bound."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}
        self.scores = np.zeros((0, len(model.languages) + 1))

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > _CACHE_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        fresh = [w for w in words if w not in self.known]
        letters = ["".join(filter(str.isalpha, w)) for w in fresh]
        scores = word_scores(self.model, letters)
        scores[[not x for x in letters]] = 0
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        self.scores = np.concatenate([self.scores, scores])

    def __call__(self, texts: list[str | None]) -> list[tuple[str, float, float, bool]]:
        words = [(t or "").lower().split() for t in texts]
        self._learn({w for ws in words for w in ws})
        return [self._judge(self.scores[list(map(self.known.__getitem__, ws))].sum(axis=0)) for ws in words]

    def _judge(self, total: np.ndarray) -> tuple[str, float, float, bool]:
        if not total[-1]:
            return UNKNOWN, 0.0, 0.0, True
        bits = -total[:-1] / total[-1]
        best = int(bits.argmin())
        score = float(1 / np.exp2((bits[best] - bits) * 20).sum())
        limit = self.model.usual[best] + self.model.slack[best] * _spread(total[-1])
        return self.model.languages[best], score, float(bits[best]), bool(bits[best] > limit)


def _spread(chars: float) -> float:
    """How much the entropy of a text of so many characters may vary, against a very long one."""
    return (1 + 200 / chars) ** 0.5


def identify(spark, model: Model, text: Column) -> Column:
    """A struct of language, score (0 to 1), bits_per_char and rejected for each text."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        found = Identifier(shared.value)
        for batch in batches:
            # texts are scored in groups of bounded length, whose new words are learnt together
            group = (batch.fillna("").str.len().cumsum() // GROUP_CHARS).to_numpy()
            rows = [r for _, texts in batch.groupby(group, sort=False) for r in found(texts.tolist())]
            yield pd.DataFrame(rows, columns=["language", "score", "bits_per_char", "rejected"])

    return run(text)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_chars: int = SAMPLE_CHARS) -> Model | None:
    """Fit on the rows with a text and a language; None if there are none.

    Texts are drawn by a hash of their content at a rate that gives about
    `sample_chars` characters for each language.  The hashes also deal the texts
    into `FIRST_TEXTS` groups, and the first text of each group is always trained
    on, so no language is lost.  A fifth of the others only sets the limits for
    rejection.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    key = F.xxhash64("text", F.lit("first"))
    firsts = [F.min(F.when(F.col("text").rlike(r"\p{L}") & (F.pmod(key, F.lit(FIRST_TEXTS)) == i), key)) for i in range(FIRST_TEXTS)]
    known = rows.groupBy("lang").agg(F.sum(F.length("text")).alias("n"), F.array_compact(F.array(*firsts)).alias("firsts")).collect()
    totals = {r["lang"]: r["n"] for r in known if r["n"]}
    if not totals:
        return None
    rate = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, sample_chars / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    always = F.create_map(*[x for r in known if r["n"] for x in (F.lit(r["lang"]), F.array(*map(F.lit, r["firsts"])).cast("array<long>"))])
    first = F.array_contains(F.element_at(always, F.col("lang")), key)
    sample = rows.filter(first | (F.element_at(rate, F.col("lang")) * 1_000_000 > drawn))
    aside = ~first & (F.pmod(F.xxhash64("text", F.lit("limit")), F.lit(5)) == 0)
    words = (sample.filter(~aside | F.lit(sum(totals.values()) < 50_000))
             .select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
             .select("lang", F.regexp_replace("word", r"[^\p{L}]", "").alias("word")).filter("word != ''")
             .groupBy("lang", "word").count())
    padded = F.concat(F.lit(_EDGE * (ORDER - 1)), "word", F.lit(_EDGE))
    grams = (words.select("lang", "count", padded.alias("p"))
             .select("lang", "count", F.explode(F.expr(f"transform(sequence(1, length(p) - {ORDER - 1}), i -> substring(p, i, {ORDER}))")).alias("gram"))
             .groupBy("lang", "gram").agg(F.sum("count").alias("n")))
    counts = grams.toPandas()
    if counts.empty:
        return None
    model = build_model(counts)
    found = sample.filter(aside).select("lang", F.length("text").alias("n"), identify(docs.sparkSession, model, F.col("text")).alias("r"))
    own = found.filter("r.language = lang").groupBy("lang").agg(F.avg("r.bits_per_char").alias("usual"))
    usual = {r["lang"]: r["usual"] for r in own.collect()}
    if not usual:
        return model
    above = F.create_map(*[F.lit(x) for k, v in usual.items() for x in (k, v)])
    excess = (F.col("r.bits_per_char") - F.element_at(above, F.col("lang"))) / F.sqrt(1 + 200 / F.greatest("n", F.lit(1)))
    worst = {r["lang"]: r["w"] for r in found.filter("r.language = lang").groupBy("lang").agg(F.max(excess).alias("w")).collect()}
    # the worst of the texts set aside is still accepted, with a bit and as much again to spare
    return replace(model, usual=np.array([usual.get(x, np.inf) for x in model.languages]),
                   slack=np.array([2 * max(0.0, worst.get(x, 0.0)) + 1 for x in model.languages]))


def identify_language(docs: DataFrame, model: Model | None, text_col: str = "text", out_col: str = "language_id") -> DataFrame:
    """`docs` with the struct `out_col`; without a model every text is unknown and rejected."""
    if model is None:
        nothing = F.from_json(F.lit(f'{{"language":"{UNKNOWN}","score":0.0,"bits_per_char":0.0,"rejected":true}}'), RESULT)
        return docs.withColumn(out_col, nothing)
    return docs.withColumn(out_col, identify(docs.sparkSession, model, F.col(text_col)))
