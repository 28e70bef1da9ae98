"""Quality rules judged twice: on each document, and on the domain it came from.

A document fails on its own if it has too few words or repeats itself too much.
Domains are then judged by how many of their documents break each of several
rules, also those too weak to turn down a single document.  A small domain's
failure rate says little, so every rate is shrunk towards the corpus by a beta
prior fitted to all domains, and a domain is turned down only when even a
cautious low estimate of one of its rates is above the limit.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.arrow import extended, texts_as_bytes, unused_names, with_columns, without
from lodestone.session import materialize
from lodestone.sources.landed import read_landed

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that occur twice or more in the list."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    runs = np.zeros(n, np.int64)
    for k in range(window):
        runs = runs * len(seen) + ids[k:n + k]
        if 0 < k < window - 1 and len(seen) ** (k + 2) >= 2 ** 62:
            runs = np.unique(runs, return_inverse=True)[1].astype(np.int64)
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(twice), 1)
    np.add.at(covered, np.flatnonzero(twice) + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """``COUNTS`` of one text; a null or empty text has none of anything."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    letters = np.frombuffer(text.translate(None, SPACES), np.uint8)
    lines, again = set(), 0
    for line in text.split(b"\n"):
        if line in lines:
            again += 1
        elif line.strip():
            lines.add(line)
    return (len(words), int((letters & 0xC0 != 0x80).sum()), len(text) - len(text.translate(None, SYMBOLS)),
            again, repeated_words(words))


def count_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``COUNTS`` of each whole text (same-named columns are replaced)."""
    kept = without(docs, *COUNTS)

    def count(batches):
        for rows in batches:
            found = np.array([text_counts(x) for x in texts_as_bytes(rows.column(text))],
                             np.int64).reshape(-1, len(COUNTS))
            yield with_columns(rows, **{c: pa.array(found[:, k]) for k, c in enumerate(COUNTS)})

    return kept.mapInArrow(count, extended(kept.schema, **dict.fromkeys(COUNTS, "long")))


#: What documents are held to, in terms of ``COUNTS``; each condition is true of a failure.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > n_words",
    "odd_word_lengths": "word_chars not between 3 * n_words and 10 * n_words",
}
#: Rules that turn a document down whatever its domain.
ALONE = ("few_words", "repeated_words")


def fit_priors(hosts: DataFrame, rules: Iterable[str]) -> dict[str, tuple[float, float]]:
    """Mean and strength (in documents) of the beta prior of the hosts' failure rates, by rule.

    The mean is the corpus's rate.  The strength comes from how far the hosts'
    rates spread beyond what chance explains (method of moments): alike hosts
    give a strong prior, unlike ones a weak one, between 1 and 10,000 documents.
    """
    n = F.col("documents")
    sums = {f"{rule}{k}": F.sum(x) for rule in rules
            for k, x in enumerate([F.col(rule), F.col(rule) * F.col(rule) / n])}
    t = hosts.agg(F.count(F.lit(1)).alias("k"), F.sum(n).alias("n"), F.sum(n.cast("double") * n).alias("nn"),
                  *(x.alias(name) for name, x in sums.items())).first()
    if not t.k:
        return dict.fromkeys(rules, (0.0, 1.0))
    priors, scale = {}, t.n - t.nn / t.n
    for rule in rules:
        failures, spread = t[f"{rule}0"], t[f"{rule}1"]
        mean = failures / t.n
        chance = mean * (1 - mean)
        between = (spread - failures * mean - (t.k - 1) * chance) / scale if scale > 0 else 0.0
        priors[rule] = mean, min(1e4, max(1.0, chance / between - 1 if between > 0 else 1e4))
    return priors


def judge_hosts(docs: DataFrame, host: str, rules: dict[str, str], max_rate: float = 0.5,
                caution: float = 2.0) -> DataFrame:
    """One row per non-null host: ``documents``, failures and shrunk rate by rule, and verdict.

    ``rules`` are conditions on the columns of ``docs``; a null one is no
    failure.  ``host_fault`` is the first rule whose shrunk rate less
    ``caution`` standard deviations is over ``max_rate``, null for a host that
    stays.  ``host_rate`` is the highest of the shrunk rates.
    """
    hosts = (docs.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count(F.lit(1)).alias("documents"), *(F.count_if(F.expr(x)).alias(r) for r, x in rules.items())))
    size, rates, faults = F.col("documents"), {}, []
    for rule, (mean, strength) in fit_priors(hosts, rules).items():
        rate = rates[f"{rule}_rate"] = (F.col(rule) + mean * strength) / (size + strength)
        low = rate - caution * F.sqrt(rate * (1 - rate) / (size + strength + 1))
        faults.append(F.when(low > max_rate, rule))
    return hosts.withColumns(rates | {"host_fault": F.coalesce(*faults),
                                      "host_rate": F.array_max(F.array(*rates.values()))})


def apply_host_rules(docs: DataFrame, host: str = "source", text: str = "text", max_rate: float = 0.5) -> DataFrame:
    """``docs`` without the text, with its counts, ``base_failed``, ``host_rate``, ``host_fault`` and ``kept``.

    A document is kept if neither its own counts nor its domain turn it down;
    one without a domain is judged alone.  Null and empty texts have too few
    words.  Repeated rows count each time.  Columns of ``docs`` named like the
    new ones are replaced.
    """
    # The counts are used three times (prior, domains, documents); the texts are read once.
    counted = materialize(count_text(without(docs, "host_rate", "host_fault", "kept"), text)
                          .drop(text).withColumn("base_failed", F.expr(" or ".join(RULES[r] for r in ALONE))))
    own, = unused_names(counted, "_host")
    hosts = judge_hosts(counted, host, RULES, max_rate).select(F.col("host").alias(own), "host_rate", "host_fault")
    return (counted.join(hosts, F.col(host) == F.col(own), "left").drop(own)
            .withColumn("kept", ~F.col("base_failed") & F.col("host_fault").isNull()))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every landed document, its source taken as the domain."""
    docs = read_landed(spark, base_dir, "documents", "doc_id", "source", "text")
    return apply_host_rules(docs).select("doc_id", *COUNTS, "base_failed", "kept", "source", "host_rate", "host_fault")
