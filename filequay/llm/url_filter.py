"""Allow or block URLs by glob rules, using a bit-parallel Shift-And automaton.

Each pattern gets one start bit and one bit per character it must consume. All patterns are packed
into an array of 64-bit words and advanced together, one step per URL character:

    state = ((state << 1) & advances[character]) | (state & stays[character])

A ``*`` has no bit of its own; it adds a self-loop to the preceding state.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, regexp_extract, translate

from filequay.llm.texts import offsets_of, text_of, with_computed_columns

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pill, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Number of 64-bit state words a task processes per batch.
STATE_WORDS = 2**18

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Separates host and path in the canonical URL, since neither can contain this character.
_SEPARATOR = "#"

_ANY_RUN, _ANY_ONE = "any run", "any one"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """A rule whose glob patterns must match the entire host and the entire path.

    ``*`` matches any sequence of characters, ``?`` matches one, and a backslash escapes the next.
    """

    name: str
    verdict: str
    host: str = "*"
    path: str = "*"


def build_site_rules(verdicts: Mapping[str, str]) -> list[UrlRule]:
    """Rules for prefixes such as ``example.org/es/``, which cover subdomains too; longest first."""
    rules = []
    for prefix in sorted(verdicts, key=len, reverse=True):
        escaped = "".join(f"\\{char}" if char in "*?\\" else char for char in prefix)
        host, slash, path = escaped.partition("/")
        for host_glob in (host, f"*.{host}"):
            rules.append(
                UrlRule(prefix, verdicts[prefix], host_glob, f"{slash}{path}*")
            )
    return rules


def build_host_word_rules(words: Iterable[str] = BLOCKED_HOST_WORDS) -> list[UrlRule]:
    """Build rules that block hosts containing any of the words, delimited by dots or hyphens."""
    return [
        UrlRule(f"host word {word}", BLOCK, f"{prefix}{word}{suffix}")
        for word in words
        for prefix in ("", "*.", "*-")
        for suffix in (".*", "-*")
    ]


def _tokenize_glob(glob: str) -> Iterator[str]:
    characters = iter(glob)
    for char in characters:
        if char == "\\":
            yield next(characters, char)
        else:
            yield {"*": _ANY_RUN, "?": _ANY_ONE}.get(char, char)


class GlobAutomaton:
    """Rules compiled to transition bitmasks. The last row covers characters used in no rule."""

    def __init__(self, rules: Sequence[UrlRule]):
        patterns = [
            [
                *_tokenize_glob(rule.host.translate(_LOWER_CASE)),
                _SEPARATOR,
                *_tokenize_glob(rule.path),
            ]
            for rule in rules
        ]
        literals = sorted({_SEPARATOR}.union(*patterns) - {_ANY_RUN, _ANY_ONE})
        row_by_char = {char: row for row, char in enumerate(literals)}
        wildcard_rows = np.arange(len(literals) + 1) != row_by_char[_SEPARATOR]
        n_words = sum(len(pattern) + 1 for pattern in patterns) // 64 + 1
        self.alphabet = np.array([ord(char) for char in literals])
        self.advances, self.stays = np.zeros((2, len(literals) + 1, n_words), np.uint64)
        self.starts, self.ends = np.zeros((2, n_words), np.uint64)
        self.end_bits = np.zeros(len(patterns), np.int64)

        bit = -1
        for rule_index, pattern in enumerate(patterns):
            bit += 1
            self.starts[bit // 64] |= np.uint64(1 << bit % 64)
            for symbol in pattern:
                masks = self.stays if symbol == _ANY_RUN else self.advances
                bit += symbol != _ANY_RUN
                masks[row_by_char.get(symbol, wildcard_rows), bit // 64] |= np.uint64(
                    1 << bit % 64
                )
            self.ends[bit // 64] |= np.uint64(1 << bit % 64)
            self.end_bits[rule_index] = bit

    def first_matches(self, urls: list[str]) -> np.ndarray:
        """Return each canonical URL's first matching rule index, or the rule count if unmatched."""
        batch_size = max(STATE_WORDS // len(self.starts), 1)
        return np.concatenate(
            [
                self._run(urls[i : i + batch_size])
                for i in range(0, len(urls), batch_size)
            ]
        )

    def _run(self, urls: list[str]) -> np.ndarray:
        code_points = np.frombuffer("".join(urls).encode("utf-32-le"), "<u4")
        in_alphabet = np.isin(code_points, self.alphabet)
        char_ids = np.where(
            in_alphabet, np.searchsorted(self.alphabet, code_points), len(self.alphabet)
        )
        lengths = np.array([len(url) for url in urls])
        order = np.argsort(lengths)
        offsets = offsets_of(lengths)[order]
        lengths = lengths[order]

        states = np.tile(self.starts, (len(urls), 1))
        for pos, n_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            state = states[n_finished:]
            mask_rows = char_ids[offsets[n_finished:] + pos]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state &= self.stays[mask_rows]
            state |= shifted & self.advances[mask_rows]

        accepted = (states & self.ends)[np.argsort(order)]
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(urls)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(
            bits != 0, np.searchsorted(self.end_bits, lowest_bit), len(self.end_bits)
        )


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the first matching rule.

    The host follows the first ``://`` and has A-Z lowercased; the path ends before any ``?`` or
    ``#``. Both are empty if the URL is null or lacks ``://``. Without a match, ``rule`` is null and
    the verdict is ``default``. URLs are matched in linear time and never truncated.
    All rows are kept, including duplicates, and empty input gives empty output. Output columns
    replace input columns of the same name.
    """
    automaton = GlobAutomaton(rules)
    rule_names = pa.array([*(rule.name for rule in rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in rules), default])

    def apply_rules(canonical_urls: pa.Array) -> list:
        urls = canonical_urls.to_pylist()
        rule_indices = automaton.first_matches(urls)
        hosts, paths = zip(*(value.split(_SEPARATOR) for value in urls))
        return [
            hosts,
            paths,
            rule_names.take(rule_indices),
            verdicts.take(rule_indices),
        ]

    host, path = (
        regexp_extract(text_of(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    canonical_url = concat_ws(
        _SEPARATOR, translate(host, ascii_uppercase, ascii_lowercase), path
    )
    schema = "host string, path string, rule string, verdict string"
    return with_computed_columns(pages_df, canonical_url, schema, apply_rules)
