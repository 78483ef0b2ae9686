"""An interpretable quality classifier: a sparse ensemble of rules over text statistics.

As in Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008), each path in a set of shallow boosted
trees becomes a rule, and a lasso logistic regression selects a small subset. Statistics and rules are built-in column
expressions, so scoring needs no Python UDF, model file or shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm.frames import (
    expand_struct,
    sample_labelled_docs,
    evaluate_once,
    text_or_empty,
)
from wagelens.llm.linear import SparseMatrix, fit_logistic, sigmoid

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a dict of NumPy arrays (training) or a struct column (scoring)."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    rules: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """Return the probability of good quality as one expression, computing only the statistics the rules use."""

        def sum_weights(stats: Column) -> Column:
            return sum(
                F.when(_evaluate_rule(rule, stats), weight).otherwise(0.0)
                for rule, weight in self.rules.items()
            )

        used = sorted(
            {condition.statistic for rule in self.rules for condition in rule}
        )
        log_odds = self.intercept + (
            evaluate_once(text_statistics(text, used), sum_weights)
            if used
            else F.lit(0.0)
        )
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def text_statistics(text: Column, names: Sequence[str] | None = None) -> Column:
    """Return a struct of language-independent statistics, limited to ``names`` if given. Empty text yields zeros."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def char_ratio(pattern: str) -> Column:
        return safe_divide(
            F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", "")),
            F.length(text),
        )

    def duplicate_ratio(items: Column) -> Column:
        return safe_divide(
            F.size(items) - F.size(F.array_distinct(items)), F.size(items)
        )

    def build_stats(words: Column) -> Column:
        lines = F.array_remove(F.split(text, "\n"), "")
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        stats = {
            "words": F.size(words),
            "word_length": safe_divide(
                F.length(F.array_join(words, "")), F.size(words)
            ),
            "words_per_line": safe_divide(F.size(words), F.size(lines)),
            "repeated_word_share": duplicate_ratio(words),
            "echoed_word_share": safe_divide(
                F.size(consecutive_repeats), F.size(words)
            ),
            "repeated_line_share": evaluate_once(lines, duplicate_ratio),
            "capital_share": char_ratio(r"\p{Lu}"),
            "digit_share": char_ratio("[0-9]"),
            "stop_share": char_ratio("[.,;:]"),
            "symbol_share": char_ratio(r"[\p{Punct}&&[^.,;:]]"),
        }
        return F.struct(
            *(stats[name].cast("double").alias(name) for name in names or stats)
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(r"\S+"), 0), build_stats)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    num_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 1.0,
    max_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> RuleEnsemble:
    """Fit a rule ensemble on the statistics of at most ``max_rows`` labelled documents; label 1 means good quality.

    A larger ``l1_penalty`` selects fewer rules. Rows with a null label or id are dropped, and texts are deduplicated.
    If only one class is present the model always predicts it, and with no labelled text it always predicts good.
    """
    binary_labels = labels.select(
        id_column, (F.col(label_column).cast("int") > 0).cast("double").alias("label")
    )
    sample = sample_labelled_docs(docs, binary_labels, max_rows, id_column, text_column)
    table = expand_struct(sample, text_statistics(F.col("text"))).drop("text").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    stats = {name: table[name].to_numpy() for name in table.column_names}
    y = stats.pop("label")

    rules = list(
        dict.fromkeys(_generate_candidate_rules(stats, y, num_trees, max_depth))
    )
    # Collapse rows with the same label and rule outcomes into one weighted row for the regression.
    outcomes = np.column_stack(
        [y > 0, *(_evaluate_rule(rule, stats) for rule in rules)]
    )
    _, unique_idx, counts = np.unique(
        np.packbits(outcomes, axis=1), axis=0, return_index=True, return_counts=True
    )
    rows, columns = np.nonzero(outcomes[unique_idx, 1:])
    features = SparseMatrix(
        rows, columns, np.ones(len(rows)), (len(unique_idx), len(rules))
    )
    model = fit_logistic(
        features, y[unique_idx], counts, l1=l1_penalty, l2=0.0, default_label=1
    )
    rule_weights = zip(rules, model.weights.tolist(), strict=True)
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in rule_weights if weight}
    )


def score_quality(
    docs: DataFrame,
    ensemble: RuleEnsemble,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Every row, including duplicates, is scored on its full text. Null text is treated as empty. Existing columns
    are preserved unless an output column has the same name.
    """

    def build_prediction(score: Column) -> Column:
        return F.struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        )

    return expand_struct(
        docs,
        evaluate_once(ensemble.score(text_or_empty(text_column)), build_prediction),
    )


def _evaluate_rule(rule: Rule, stats):
    return reduce(and_, (condition.holds(stats) for condition in rule))


def _generate_candidate_rules(
    stats: dict[str, np.ndarray], y: np.ndarray, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit boosted trees, each on a random half of the statistics, and yield the path to each non-root node."""
    if len(set(y)) < 2:
        return
    rng = np.random.default_rng(0)
    sort_idx = {
        name: np.argsort(values, kind="stable") for name, values in stats.items()
    }
    margins = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals, hessians = y - probs, probs * (1 - probs)
        feature_subset = rng.choice(
            list(stats), len(stats) // 2, replace=False
        ).tolist()
        stack: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(y), bool))]
        while stack:
            path, node_mask = stack.pop()
            splits = [
                (
                    *_find_best_split(
                        stats[name],
                        sort_idx[name][node_mask[sort_idx[name]]],
                        residuals,
                        hessians,
                    ),
                    name,
                )
                for name in (feature_subset if len(path) < max_depth else ())
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain <= 0:
                margins[node_mask] += (
                    _LEARNING_RATE
                    * residuals[node_mask].sum()
                    / (hessians[node_mask].sum() + 1)
                )
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                # Keep only the last bound per statistic and direction, since it is always the tightest.
                yield tuple(
                    sorted({bound[:2]: bound for bound in (*path, condition)}.values())
                )
                stack.append(((*path, condition), node_mask & condition.holds(stats)))


def _find_best_split(
    values: np.ndarray, rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the gain and midpoint threshold of the best split of ``rows``, which must be sorted by value."""
    sorted_values = values[rows]
    grad = np.cumsum(residuals[rows])
    hess = np.cumsum(hessians[rows])
    splits = np.flatnonzero(sorted_values[:-1] < sorted_values[1:])
    splits = splits[
        (splits + 1 >= _MIN_LEAF_ROWS) & (len(rows) - splits - 1 >= _MIN_LEAF_ROWS)
    ]
    if not len(splits):
        return 0.0, 0.0
    scores = grad[splits] ** 2 / (hess[splits] + 1) + (grad[-1] - grad[splits]) ** 2 / (
        hess[-1] - hess[splits] + 1
    )
    best = splits[scores.argmax()]
    return float(scores.max() - grad[-1] ** 2 / (hess[-1] + 1)), float(
        sorted_values[best : best + 2].mean()
    )
