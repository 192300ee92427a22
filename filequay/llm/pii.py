"""PII detection and masking with regex patterns and a semi-Markov conditional random field (CRF).

Validated patterns detect plain emails, IP addresses, card numbers and phone numbers. The CRF covers
what they miss: obfuscated emails, national phone numbers, credentials, account numbers and names
that follow a title or introduction. It scores whole segments by shape, checksum and context, and
predicts boundaries and kinds jointly.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from filequay.llm.pii_examples import (
    PII_TEMPLATES,
    Example,
    generate_synthetic_examples,
)
from filequay.llm.pii_features import ANCHOR_PATTERN, Lattice
from filequay.llm.pii_patterns import Span, find_pattern_spans
from filequay.llm.semi_crf import OUTSIDE, Segments, SemiMarkovCrf, fit_crf
from filequay.llm.texts import (
    column,
    text_of,
    get_unused_column_name,
    with_computed_columns,
)
from filequay.llm.training import sample_by_hash

PII_KINDS = tuple(PII_TEMPLATES)

MAX_CORPUS_LINES = 400
MAX_LINE_LENGTH = 240
NUM_SYNTHETIC_LINES = 4000
TRAINING_STEPS = 400

# The corpus sample reaches full size given one line containing a digit per this many documents.
DOCUMENTS_PER_LINE = 100

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def train_span_model(
    docs: DataFrame,
    text: str = "text",
    annotated: Sequence[Example] = (),
    max_corpus_lines: int = MAX_CORPUS_LINES,
) -> SemiMarkovCrf:
    """Train the CRF on short lines: ``annotated`` examples, synthetic examples and a corpus sample.

    Up to ``max_corpus_lines`` lines containing digits or ``@`` are sampled, and only those where
    pattern matches cover every anchor are used. They adapt the model to the corpus's formats and
    vocabulary. A corpus need not have any such lines.
    """
    lines = (
        docs.select(text_of(text).alias("text"))
        .filter("text RLIKE '[0-9@]'")
        .selectExpr(r"explode(split(text, '\n')) AS line")
        .filter(f"length(line) <= {MAX_LINE_LENGTH} AND line RLIKE '[0-9]{{2}}|@'")
    )
    sample_df = sample_by_hash(
        lines, "line", max_corpus_lines, docs.count() // DOCUMENTS_PER_LINE
    )
    sample = sorted(row.line for row in sample_df.collect())
    labelled = [
        (line, spans)
        for line in sample
        if _is_fully_covered(spans := find_pattern_spans(line), line)
    ]
    words = re.findall(
        r"(?<= )[a-z]{1,12}(?= )", " ".join(line for line, _ in labelled)
    )
    return _fit(
        [
            *annotated,
            *labelled,
            *generate_synthetic_examples(words, NUM_SYNTHETIC_LINES),
        ]
    )


def _is_fully_covered(spans: list[Span], line: str) -> bool:
    anchors = (match.end() for match in re.finditer(ANCHOR_PATTERN, line))
    coverage_counts = (
        sum(span.start < anchor <= span.end for span in spans) for anchor in anchors
    )
    return all(count == 1 for count in coverage_counts)


def _fit(examples: Sequence[Example]) -> SemiMarkovCrf:
    lattice = Lattice([line for line, _ in examples])
    batches = (
        (batch.starts, batch.ends, batch.features) for batch in lattice.candidates()
    )
    segments = Segments(*map(np.concatenate, zip(*batches)))
    label_by_bounds = {
        (offset + start, offset + end): PII_KINDS.index(kind)
        for offset, (_, spans) in zip(lattice.text_starts.tolist(), examples)
        for kind, start, end in spans
    }
    bounds = zip(lattice.starts[segments.starts], lattice.ends[segments.ends - 1])
    labels = np.array([label_by_bounds.get(pair, OUTSIDE) for pair in bounds])
    return fit_crf(
        segments,
        lattice.text_of(segments.starts),
        labels,
        len(PII_KINDS),
        TRAINING_STEPS,
    )


def find_spans(
    texts: pa.Array, model: SemiMarkovCrf
) -> list[list[tuple[str, int, int, bool]]]:
    """Return each text's PII spans, sorted by kind and start offset.

    CRF spans that are fully covered by pattern matches are dropped.
    """
    spans_by_row = [[] for _ in range(len(texts))]
    candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, ANCHOR_PATTERN))
    candidate_texts = texts.take(candidate_rows).to_pylist()
    lattice = Lattice(candidate_texts)
    pattern_mask = np.zeros(len(lattice.text), bool)
    for row, offset, text in zip(candidate_rows, lattice.text_starts, candidate_texts):
        for span in find_pattern_spans(text):
            spans_by_row[row].append((*span, True))
            pattern_mask[offset + span.start : offset + span.end] = True
    for first, stop, label in model.best_labelling(lattice.candidates()):
        start, end, text_index = (
            lattice.starts[first],
            lattice.ends[stop - 1],
            lattice.text_of(first),
        )
        if not pattern_mask[start:end].all():
            bounds = (
                int(position - lattice.text_starts[text_index])
                for position in (start, end)
            )
            spans_by_row[candidate_rows[text_index]].append(
                (PII_KINDS[label], *bounds, False)
            )
    return [
        sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:]))
        for spans in spans_by_row
    ]


def find_personal_data(
    docs: DataFrame, model: SemiMarkovCrf, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` array of ``(kind, start, end, by_pattern)``, sorted by kind and start offset.

    Offsets are in code points and ``end`` is exclusive. Texts are never truncated, and null or
    empty texts have no spans. Ties between labellings resolve to the first one found. All rows are
    preserved, including duplicates, and empty input gives empty output. An existing ``spans``
    column is overwritten.
    """
    schema = f"spans {SPANS_TYPE}"
    return with_computed_columns(
        docs, text_of(text), schema, lambda texts: [find_spans(texts, model)]
    )


def mask_personal_data(
    docs: DataFrame, model: SemiMarkovCrf, text: str = "text", length: str | None = None
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows and columns are
    preserved, and texts without spans, including nulls, are unchanged. If the column named by
    ``length`` exists, it is updated to the new code point count for each modified text.
    """

    def mask_batch(texts: pa.Array) -> list[list[str | None]]:
        text_spans = zip(texts, find_spans(texts, model))
        return [
            [
                _mask_spans(value.as_py(), spans) if spans else None
                for value, spans in text_spans
            ]
        ]

    masked_column = get_unused_column_name(docs, "masked")
    updates = {text: coalesce(masked_column, column(text))}
    if length in docs.columns:
        new_length = F.length(masked_column).cast(docs.schema[length].dataType)
        updates[length] = coalesce(new_length, column(length))
    masked_df = with_computed_columns(
        docs, text_of(text), f"{masked_column} string", mask_batch
    )
    return masked_df.withColumns(updates).drop(masked_column)


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
