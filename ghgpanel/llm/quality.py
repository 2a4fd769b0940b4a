"""Text quality from a sparse ensemble of readable rules.

Trees grown over text statistics give candidate rules, one for each path from
a root; a lasso logistic regression keeps the few that matter. The kept rules
become one Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgpanel.llm.storage import stored
from ghgpanel.llm.text import LOWER, find_words, gram_hashes, gram_starts, slices, text_bytes, word_hashes, WHITE_SPACE

# Labelled rows that a model is fitted on at most; the choice follows a hash of
# doc_id, so it does not depend on how the data are stored.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002

STATISTICS = (
    "log_words",  # logarithm of 1 + number of words
    "word_length",  # mean bytes of a word
    "upper",  # share of ASCII capitals among the bytes
    "digits",  # of digits
    "signs",  # of ASCII punctuation
    "non_ascii",  # of bytes beyond ASCII
    "lone_signs",  # share of words that are punctuation only
    "sign_ends",  # share of words that end in a sign other than . , ; : ? ' " )
    "distinct_words",  # distinct words by words
    "distinct_runs",  # distinct runs of three words by runs
    "line_words",  # logarithm of 1 + words per line
)

# The bytes that each share counts.
_CLASSES = {
    "upper": [*range(65, 91)],
    "digits": [*range(48, 58)],
    "signs": [c for c in range(33, 127) if not chr(c).isalnum()],
    "non_ascii": [*range(128, 256)],
}
_SIGN = np.isin(np.arange(256), _CLASSES["signs"])
_ODD_END = _SIGN & ~np.isin(np.arange(256), [ord(c) for c in ".,;:?'\")"])


class Rule(NamedTuple):
    """A conjunction of conditions ``(statistic, is_above, threshold)``."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float

    def column(self) -> Column:
        return reduce(Column.__and__, (F.col(s) > t if above else F.col(s) <= t for s, above, t in self.conditions))


class RuleModel(NamedTuple):
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """Probability of good quality, from columns named as ``STATISTICS``."""
        total = sum((F.when(r.column(), r.weight).otherwise(0.0) for r in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of ``text`` to every row. A null text counts as
    empty, whose statistics are all 0; columns of their names are replaced."""
    docs = docs.drop(*STATISTICS)
    return docs.mapInArrow(_statistics, T.StructType([*docs.schema, *(T.StructField(s, T.DoubleType()) for s in STATISTICS)]))


def fit(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit a model on rows with ``doc_id``, the statistics and ``quality`` (1
    good, 0 poor; rows with a null label are left out). With one class only,
    the model has no rules and scores its share; without rows it scores 1/2."""
    rows = labelled.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"), *STATISTICS)
    # The sample is small, so it is one file, and each pass over it one task.
    sample = stored(rows.orderBy(F.xxhash64("doc_id"), "doc_id", *STATISTICS).limit(max_rows), "labelled_sample")
    n, good = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(float(np.log((good + 0.5) / (n - good + 0.5))), ())
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird")
    trees = forest.fit(_features(sample, [F.col(s) for s in STATISTICS])).trees
    rules = [Rule(path, 1.0) for path in sorted({path for tree in trees for path in _paths(tree._call_java("rootNode"))})]
    if not rules:
        return RuleModel(float(np.log(good / (n - good))), ())
    flagged = _features(sample, [rule.column().cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(flagged)
    kept = (rule._replace(weight=float(w)) for rule, w in zip(rules, lasso.coefficients, strict=True) if w)
    return RuleModel(float(lasso.intercept), tuple(kept))


def _features(sample: DataFrame, columns: list[Column]) -> DataFrame:
    return sample.select("label", array_to_vector(F.array(*columns)).alias("features"))


def _paths(node, above: tuple = ()) -> Iterator[tuple]:
    """The conditions that lead to each node below the root."""
    if above:
        yield above
    if node.subtreeDepth():
        split = node.split()
        statistic, threshold = STATISTICS[split.featureIndex()], split.threshold()
        yield from _paths(node.leftChild(), (*above, (statistic, False, threshold)))
        yield from _paths(node.rightChild(), (*above, (statistic, True, threshold)))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        data, bounds = text_bytes(rows["text"])
        words = find_words(LOWER[data], bounds, ~WHITE_SPACE[data])
        n_words, n_bytes = np.diff(words.first), np.diff(bounds)

        def in_text(flags, ends):
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])

        def share(part, whole):
            return part / np.maximum(whole, 1)

        signs_before = np.concatenate([[0], np.cumsum(_SIGN[data])])
        only_signs = signs_before[words.end] - signs_before[words.start] == words.end - words.start
        of_byte = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(bounds, bounds[1:], strict=False)])
        hashes, text = word_hashes(words), words.text_of_word()
        runs, starts = gram_hashes(hashes, 3), np.flatnonzero(gram_starts(words.first, 3))
        found = {
            "log_words": np.log1p(n_words),
            "word_length": share(in_text(words.end - words.start, words.first), n_words),
            "lone_signs": share(in_text(only_signs, words.first), n_words),
            "sign_ends": share(in_text(_ODD_END[data[words.end - 1]], words.first), n_words),
            "distinct_words": share(_distinct(text, hashes, len(n_words)), n_words),
            "distinct_runs": share(_distinct(text[starts], runs[starts], len(n_words)), n_words - 2),
            "line_words": np.log1p(share(n_words, of_byte[:, 10] + 1)),
        }
        for name, members in _CLASSES.items():
            found[name] = share(of_byte[:, members].sum(axis=1), n_bytes)
        for name in STATISTICS:
            rows = rows.append_column(name, pa.array(found[name].astype(float)))
        yield rows


def _distinct(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """Distinct hashes of each text (by their upper 44 bits)."""
    pairs = np.unique((text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    return np.bincount((pairs >> np.uint64(44)).view(np.int64), minlength=n_texts)
