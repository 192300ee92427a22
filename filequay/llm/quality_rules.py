"""Rule-based quality filtering as a short-circuit cascade.

A text is kept if no rule rejects it, so rule order affects only the cost, not which texts are kept.
The rules are profiled on a sample and ordered by rejections per second. Evaluation of each text
then stops at the first rule that rejects it.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from filequay.llm.texts import text_of, with_computed_columns

SAMPLE_ROWS = 1000

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))
_WORD_WITHOUT_LETTER = re.compile(rb"\s[^\sA-Za-z\x80-\xff]++(?!\S)")


class TextMetrics:
    """Quality metrics for a single text, each computed lazily on first access."""

    def __init__(self, text: str):
        self.text = text
        self._bytes = text.encode()

    def _count(self, characters: bytes) -> int:
        return len(self._bytes) - len(self._bytes.translate(None, characters))

    @cached_property
    def _words(self) -> list[bytes]:
        return self._bytes.split()

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self._bytes.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self._words)

    @property
    def n_lines(self) -> int:
        """Number of non-blank lines."""
        return len(self._lines)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.text) - self._count(_WHITE_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self._count(_SYMBOLS)

    @cached_property
    def n_capitals(self) -> int:
        return self._count(_UPPERCASE)

    @cached_property
    def n_letterless_words(self) -> int:
        """Number of words that contain only non-letter ASCII characters."""
        return len(_WORD_WITHOUT_LETTER.findall(b" " + self._bytes))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a trigram that occurs more than once in the text."""
        trigrams = list(zip(self._words, self._words[1:], self._words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], bool]


@dataclass(frozen=True)
class PlannedRule:
    """A rule with its cost in seconds per text and its rejection rate on texts that reach it."""

    rule: Rule
    cost: float
    selectivity: float


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

PROSE_RULES = (
    Rule("too_short", lambda m: m.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda m: 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words,
    ),
    Rule("repeated_lines", lambda m: m.n_dup_lines > 0.5 * m.n_lines),
    Rule("symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 12 * m.n_words),
    Rule("shouting", lambda m: m.n_capitals > 0.4 * m.word_chars),
    Rule("few_letters", lambda m: m.n_letterless_words > 0.3 * m.n_words),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[PlannedRule]:
    """Order the rules by profiling each one on about ``sample_rows`` texts from all partitions.

    Greedily picks the rule that rejects the most remaining texts per second, so a rule made
    redundant by an earlier one runs later. Empty input preserves the original order.
    """

    def profile_rules(texts: pa.Array) -> list[list]:
        trials = [
            [_time_rule(rule, doc) for rule in rules] for doc in texts.to_pylist()
        ]
        return [[[trial[field] for trial in row] for row in trials] for field in (0, 1)]

    texts = docs.select(text_of(text).alias("text"))
    sample = texts.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    schema = "rejected array<boolean>, seconds array<double>"
    trials = (
        with_computed_columns(sample, col("text"), schema, profile_rules)
        .drop("text")
        .collect()
    )
    if not trials:
        return [PlannedRule(rule, 0.0, 0.0) for rule in rules]

    costs = np.maximum(np.mean([trial.seconds for trial in trials], axis=0), 1e-9)
    rejections = np.array([trial.rejected for trial in trials], bool)
    plan, remaining = [], list(range(len(rules)))
    while remaining:
        reject_rates = rejections.sum(axis=0) / max(len(rejections), 1)
        best = max(remaining, key=lambda i: (reject_rates[i] / costs[i], -costs[i]))
        plan.append(
            PlannedRule(rules[best], float(costs[best]), float(reject_rates[best]))
        )
        remaining.remove(best)
        rejections = rejections[~rejections[:, best]]
    return plan


def _time_rule(rule: Rule, text: str) -> tuple[bool, float]:
    metrics = TextMetrics(text)
    start = time.perf_counter()
    return bool(rule.rejects(metrics)), time.perf_counter() - start


def apply_cascade(
    docs: DataFrame,
    plan: Sequence[PlannedRule],
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rule to reject) and the metrics in ``report``.

    Reported metrics are computed for every text; the others only when an evaluated rule needs them.
    Texts are never truncated, and null is treated as empty. Rows are evaluated independently, so
    duplicates are preserved and empty input gives empty output. Output columns overwrite input
    columns of the same name.
    """
    rules = [planned.rule for planned in plan]

    def evaluate_text(text: str) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(metrics, name) for name in report),
        )

    def evaluate_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(evaluate_text, texts.to_pylist())))

    fields = [
        "kept boolean",
        "rejected_by string",
        *(f"{name} bigint" for name in report),
    ]
    return with_computed_columns(docs, text_of(text), ", ".join(fields), evaluate_batch)
