"""Quality scores from a sparse ensemble of rules, learned from labelled texts and compiled into Spark columns.

1. Every text is measured once: shares of characters, repetition, lengths (``MEASURES``).
2. Shallow trees are fitted to the labelled texts. Each path from a root to a node below it is a rule, a
   conjunction such as ``symbol_share > 0.02 and mean_word <= 9.1``.
3. A logistic regression with an L1 penalty weighs the rules and drops most of them.
4. What is left is a handful of weighted conditions, which become one column expression. Scoring needs no model
   file and no Python beyond the measuring.

    measured = documents.select("doc_id", text_measures("text").alias("m")).select("doc_id", "m.*")
    model = fit_rules(measured.join(labels, "doc_id").withColumnRenamed("quality", "label"))
    measured.select("doc_id", model.score())

A null or empty text has zeros as its measures and is scored by them like any other. Without labels the score is
0.5 everywhere, with labels of one kind only it is their smoothed share.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.wordscan import SPACED_WORDS, byte_set, gram_hashes, mix, scan, word_hashes
from spokes.session import work_root

MEASURES = (
    "n_words", "mean_word", "upper_share", "digit_share", "symbol_share", "stress_share", "stop_share", "other_script_share",
    "distinct_word_share", "top_word_share", "repeated_run_share", "distinct_line_share", "words_per_line",
)
#: About so many labelled texts are learned from; more are thinned out by a hash of their measures.
LEARNED_TEXTS = 200_000
TREES, DEPTH = 24, 3
PENALTY = 0.002
GOOD_FROM = 0.3

_LINES = byte_set((0x0A, 0x0A), inverse=True)
_UPPER = byte_set((0x41, 0x5A))
_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A))
_DIGIT = byte_set((0x30, 0x39))
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>@^~_=+\\{}[]"))
_STRESS = np.isin(np.arange(256), list(b"!?"))
_STOP = np.isin(np.arange(256), list(b".,;:"))
_OTHER = byte_set((0xC0, 0xFF))  # the first byte of each character beyond ASCII
_CHARACTER = byte_set((0x80, 0xBF), inverse=True)


def text_measures(text: Column | str) -> Column:
    """The measures of each text as a struct of doubles, in the order of ``MEASURES``.

    Shares are by characters, of upper-case letters by letters, of words and runs by words, of lines by lines.
    """
    return F.arrow_udf(_measure, f"struct<{', '.join(f'{name}: double' for name in MEASURES)}>")(text)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _per_text_counts(hashes: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: its different hashes, the count of its most frequent one, and the hashes it holds more than once."""
    n_texts = len(bounds) - 1
    text = np.searchsorted(bounds, at, "right") - 1
    _, first, counts = np.unique(mix(hashes + text.astype(np.uint64)), return_index=True, return_counts=True)
    top = np.zeros(n_texts, np.int64)
    np.maximum.at(top, text[first], counts)
    repeated = np.bincount(text[first], np.where(counts > 1, counts, 0), n_texts)
    return np.bincount(text[first], minlength=n_texts), top, repeated


def _measure(texts: pa.Array) -> pa.Array:
    slices = []
    for part in scan(texts, SPACED_WORDS):
        characters = part.per_text(_CHARACTER[part.data])
        count = lambda kind: part.per_text(kind[part.data])
        words = word_hashes(part)
        distinct, top, _ = _per_text_counts(words, part.bounds, np.arange(len(words)))
        at, runs = gram_hashes(words, part.bounds, 3)
        _, _, repeated = _per_text_counts(runs, part.bounds, at)
        in_words = part.per_text(_CHARACTER[part.data] & SPACED_WORDS[part.data])
        slices.append([
            part.n_words, _share(in_words, part.n_words), _share(count(_UPPER), count(_LETTER)),
            *(_share(count(kind), characters) for kind in (_DIGIT, _SYMBOL, _STRESS, _STOP, _OTHER)),
            _share(distinct, part.n_words), _share(top, part.n_words), _share(repeated, part.n_words),
        ])
    lines = []
    for part in scan(texts, _LINES):
        hashes = word_hashes(part)
        lines.append([_per_text_counts(hashes, part.bounds, np.arange(len(hashes)))[0], part.n_words])
    columns = [np.concatenate(c) for c in zip(*slices)] or [np.zeros(0)] * (len(MEASURES) - 2)
    distinct_lines, n_lines = [np.concatenate(c) for c in zip(*lines)] or [np.zeros(0)] * 2
    columns += [_share(distinct_lines, n_lines), _share(columns[0], n_lines)]
    return pa.StructArray.from_arrays([pa.array(np.asarray(c, np.float64)) for c in columns], list(MEASURES))


@dataclass(frozen=True)
class Rule:
    """A conjunction: each measure lies above its first bound and not above its second."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        tests = []
        for name, above, upto in self.bounds:
            tests += [F.col(name) > above] if above > -math.inf else []
            tests += [F.col(name) <= upto] if upto < math.inf else []
        return reduce(and_, tests)

    def __str__(self) -> str:
        return " and ".join(
            (f"{above:.4g} < " if above > -math.inf else "") + name + (f" <= {upto:.4g}" if upto < math.inf else "") for name, above, upto in self.bounds
        )


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept; ``score`` is the chance of label 1."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...] = ()

    def score(self) -> Column:
        terms = [F.when(rule.column(), weight).otherwise(0.0) for rule, weight in self.weights]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


_TEST = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def tree_rules(description: str, names: Iterable[str] = MEASURES) -> set[Rule]:
    """The rules of a fitted tree, one for each node below the root, from Spark's description of it."""
    names, path, rules = list(names), [], set()
    for line in description.splitlines():
        if test := _TEST.match(line):
            depth, feature, side, value = len(test[1]), names[int(test[2])], test[3], float(test[4])
            path = [step for step in path if step[0] < depth] + [(depth, feature, side, value)]
            bounds: dict[str, tuple[float, float]] = {}
            for _, name, way, at in path:
                above, upto = bounds.get(name, (-math.inf, math.inf))
                bounds[name] = (max(above, at), upto) if way == ">" else (above, min(upto, at))
            rules.add(Rule(tuple((name, *bounds[name]) for name in sorted(bounds))))
    return rules


def fit_rules(labelled: DataFrame, max_texts: int = LEARNED_TEXTS, seed: int = 1) -> RuleModel:
    """Learn rules from rows that hold the measures and ``label`` (0 or 1; rows without one are left out)."""
    rows = labelled.select(F.col("label").cast("double").alias("label"), *MEASURES).filter("label in (0, 1)")
    n, good = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        share = (good + 1) / (n + 2)
        return RuleModel(math.log(share / (1 - share)))
    if n > max_texts:
        rows = rows.filter(F.pmod(F.xxhash64(*MEASURES), F.lit(1 << 20)) < int(max_texts / n * (1 << 20)))
    rows = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(rows).cache()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=seed).fit(rows)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)), key=str)
    if not rules:
        return RuleModel(math.log(good / (n - good)))
    held = rows.select("label", array_to_vector(F.array(*(rule.column().cast("double") for rule in rules))).alias("features")).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(held)
    rows.unpersist()
    held.unpersist()
    return RuleModel(lasso.intercept, tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by rules learned from four fifths of the labelled ones; the rest is held out for judging."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{work_root(spark)}/measures-{uuid.uuid4().hex}"
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    documents.select("doc_id", held_out.alias("held_out"), text_measures("text").alias("m")).select("doc_id", "held_out", "m.*").write.parquet(folder)
    measured = spark.read.parquet(folder)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_rules(measured.filter("not held_out").join(labels, "doc_id"))
    return measured.select("doc_id", "held_out", model.score().alias("score")).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
