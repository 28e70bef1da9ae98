"""Mixing a corpus to target weights of domains that documents belong to only in part.

A classifier fitted to a table of labels gives each document the probability of
every domain.  A document then counts towards each domain with that share of its
tokens, and documents get non-negative rates (how often to use them) that bring
the expected token totals of the domains to their targets.  The rates solve a
least-squares problem by projected gradient steps: each step is one aggregation
over all documents, and only one number per domain leaves Spark.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.arrow import extended, with_columns, without
from lodestone.session import materialize
from lodestone.sources.landed import read_landed

CLEAN, POOR, TOXIC = "clean", "poor", "toxic"
#: Shares of all tokens.
TARGETS = {CLEAN: 0.97, POOR: 0.03, TOXIC: 0.0}
#: Tokens of the largest target, as a multiple of what the corpus has of it; a
#: little over 1 keeps every document that clearly belongs to it.
PASSES = 1.1
#: Labelled documents that the classifier is fitted to, at most, and words it looks at.
LABELLED_ROWS, FEATURES = 8_000, 2_000
#: Least chi-square part of a word that tells domains apart; fewer are chance.
TELLING = 15.0
FIT_STEPS, MIX_STEPS = 300, 40
#: Steps end when the totals are this near to the targets, or come no nearer by this part.
TOLERANCE = 1e-3

WORDS = re.compile(r"\w+|[^\w\s]")
SHOUTED, REPEATED = " shouted", " repeated"


def text_features(text: str | None) -> tuple[set[str], int]:
    """The distinct words and punctuation of a whole text, two marks of its style, and its tokens."""
    found = WORDS.findall(text or "")
    marks = set(map(str.lower, set(found)))
    if found:
        if sum(map(str.isupper, found)) * 2 > len(found):
            marks.add(SHOUTED)
        if len(marks) * 4 < len(found) and Counter(found).most_common(1)[0][1] * 4 > len(found):
            marks.add(REPEATED)
    return marks, len(found)


class DomainModel:
    """Softmax regression on the presence of the most telling words."""

    def __init__(self, domains: list[str]):
        self.domains = domains
        self.columns: dict[str, int] = {}
        self.weights = np.zeros((1, len(domains)))

    def fit(self, marks: list[list[str]], labels: list[str], words: list[str]) -> DomainModel:
        """Learn from which of the ``words`` each document has, and its domain; no rows leave all domains equal."""
        if not marks:
            return self
        truth = np.array([[x == d for d in self.domains] for x in labels], np.float32)
        share = truth.mean(axis=0)
        self.columns = {w: k for k, w in enumerate(words)}
        table = np.stack([self._row(x) for x in marks])
        weights = np.zeros((table.shape[1], len(self.domains)), np.float32)
        weights[-1] = np.log(np.maximum(share, 1e-6))
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, FIT_STEPS + 1):
            slope = table.T @ (self._softmax(table @ weights) - truth) / len(table) + 1e-4 * weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            weights -= 0.03 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        self.weights = weights
        return self

    def _row(self, marks: list[str]) -> np.ndarray:
        row = np.zeros(len(self.columns) + 1, np.float32)
        row[[self.columns[w] for w in marks if w in self.columns]] = 1
        row[-1] = 1
        return row

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return grown / grown.sum(axis=-1, keepdims=True)

    def posterior(self, marks: set[str]) -> np.ndarray:
        at = [self.columns[w] for w in marks if w in self.columns]
        return self._softmax(self.weights[at].sum(axis=0) + self.weights[-1])


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], rows: int = LABELLED_ROWS) -> DomainModel:
    """A model fitted to at most ``rows`` of the labelled documents.

    ``labelled`` has ``doc_id`` and ``domain``; null or unknown domains are
    passed over.  A hash of the id picks the documents, so reruns agree.
    """
    known = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(rows)

    def read(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "words": pa.array([sorted(text_features(x)[0]) for x in batch.column("text").to_pylist()],
                                  pa.list_(pa.string())),
                "domain": batch.column("domain")})

    marked = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain")
                         .mapInArrow(read, "words array<string>, domain string"))
    words = telling_words(marked, domains)
    # Only the chosen words of each document leave Spark.
    own = F.array_intersect("words", F.lit(words) if words else F.array().cast("array<string>"))
    found = marked.select("domain", F.array_sort(own).alias("words")).collect()
    found.sort(key=lambda x: (x.domain, x.words))
    return DomainModel(domains).fit([x.words for x in found], [x.domain for x in found], words)


def telling_words(marked: DataFrame, domains: list[str]) -> list[str]:
    """The words whose documents are dealt over the domains least as chance would have it."""
    counts = dict(marked.groupBy("domain").count().collect())
    total = sum(counts.values())
    if not total:
        return []
    of = [F.sum((F.col("domain") == d).cast("long")) for d in domains]
    seen = marked.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *(x.alias(f"n{k}") for k, x in enumerate(of)))
    expected = [F.col("n") * (counts.get(d, 0) / total) for d in domains]
    telling = F.greatest(*(F.pow(F.col(f"n{k}") - e, F.lit(2)) / F.greatest(e, F.lit(0.1))
                           for k, e in enumerate(expected)))
    return [x.word for x in seen.where("n > 2").withColumn("telling", telling)
            .where(F.col("telling") >= TELLING).orderBy(F.desc("telling"), "word").limit(FEATURES).collect()]


def add_posteriors(docs: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the probabilities of the model's domains, ``posterior``."""
    kept = without(docs, "n_tokens", "posterior")

    def predict(batches):
        for rows in batches:
            found = [text_features(x) for x in rows.column(text).to_pylist()]
            yield with_columns(rows, n_tokens=pa.array([n for _, n in found], pa.int64()),
                               posterior=pa.array([model.posterior(m) for m, _ in found], pa.list_(pa.float64())))

    return kept.mapInArrow(predict, extended(kept.schema, n_tokens="long", posterior="array<double>"))


def _rate(steps: list[list[float]]):
    """A document's rate after the steps taken so far, never below 0 on the way."""
    if not steps:
        return F.lit(1.0)
    return F.aggregate(F.lit(steps), F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate + F.aggregate(
        F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(docs: DataFrame, targets: list[float], passes: float = PASSES) -> list[list[float]]:
    """Gradient steps that lead from a rate of 1 to rates that meet the targets.

    ``docs`` has ``n_tokens`` and ``posterior``.  Steps are scaled by the domains'
    overlap in tokens, so few are needed.  Targets out of reach are met as
    nearly as non-negative rates can.
    """
    size = len(targets)
    part = [F.get("posterior", F.lit(k)) for k in range(size)]
    overlap = docs.agg(*(F.coalesce(F.sum(F.col("n_tokens") * part[a] * part[b]), F.lit(0.0))
                         for a in range(size) for b in range(size))).first()
    overlap = np.array(overlap, float).reshape(size, size)
    totals = overlap.sum(axis=1)  # the posteriors of a document sum to 1
    if not totals.sum():
        return []
    most = int(np.argmax(targets))
    aim = np.array(targets) / targets[most] * totals[most] * passes
    scale = np.linalg.pinv(overlap, rcond=1e-9)
    steps: list[list[float]] = []
    before = np.inf
    for _ in range(MIX_STEPS):
        rate = _rate(steps)
        now = np.array(docs.agg(*(F.sum(F.col("n_tokens") * rate * p) for p in part)).first(), float)
        apart = np.abs(aim - now).sum()
        if apart <= TOLERANCE * aim.sum() or before - apart <= TOLERANCE * aim.sum():
            break
        before = apart
        steps.append((scale @ (aim - now)).tolist())
    return steps


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None,
        passes: float = PASSES) -> DataFrame:
    """Every document's ``doc_id`` with ``n_tokens``, ``posterior`` (in the order of
    ``targets``), ``rate`` and ``copies``, the rate rounded up or down by a hash of the id.

    Null and empty texts have no tokens; their rate follows from the domain
    they are most likely in.  Without labels all domains are equally likely.
    """
    targets = targets or TARGETS
    model = fit_domains(docs, labelled, list(targets))
    known = materialize(add_posteriors(docs.select("doc_id", "text"), model).drop("text"))
    rate = _rate(fit_rates(known, list(targets.values()), passes))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(2 ** 20)) / 2.0 ** 20
    return known.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def label_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document, from its marks for quality and toxicity."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR)
                         .when(F.col("quality") == 1, CLEAN).alias("domain"))


def repeat_by_rate(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs`` with each row as often as its id's ``copies`` say; 0 drops it.

    Rows that share an id take the largest count among them.
    """
    copies = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.expr("case when _copies > 0 then sequence(1, _copies) end")))
            .select(docs.columns))


def document_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates that bring the landed documents to the target weights of clean, poor and toxic text."""
    return mix(read_landed(spark, base_dir, "documents", "doc_id", "text"),
               label_domains(read_landed(spark, base_dir, "labels")))
