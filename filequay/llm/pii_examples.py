"""Synthetic training examples for the span model, for corpora without annotated spans.

Random values in known formats are mixed with words from the corpus and with hard negatives that
resemble PII. All values are synthetic.
"""

import random
import re
import string
from collections.abc import Sequence

from filequay.llm.pii_patterns import Span, extract_digits, passes_luhn

Example = tuple[str, list[Span]]

# Template syntax: «» delimits the entity. A placeholder is a character set with a length or
# length range, {w} for a word, {W} for a capitalised word, or {a|b} for a choice. ✓ is a valid
# Luhn check digit and ✗ is an invalid one.
PII_TEMPLATES = {
    "email": (
        "{|mail |write to }«{w}{|.|_}{w}{d0-2}@{w}{d0-1}.{com|org|net|co.uk}»",
        "{|mail |contact }«{w}{|.}{w}{d0-2} {[at]|(at)|[AT]} {w} {[dot]|(dot)|[DOT]} {com|org}»",
        "«{w}{|.}{d0-2}{w}{[at]|(at)| @ | [at] | (at) }{w}{d0-1}{|.example}.{com|org|net}»",
        "«{w}{d0-2} {at|AT} {w} {dot|DOT} {com|org|net}»",
    ),
    "ip": (
        "{|from |host }«" + ".".join(["{{d1-2}|1{d2}|2{0|1|2|3|4}{d1}}"] * 4) + "»",
        "«{2001|fe80}:{h3-4}:{h3-4}:{h4}:{h4}:{h4}:{h3-4}:{h4}»",
        "«{2001|fe80}:{h3-4}::{h4}:{h3-4}»",
    ),
    "card": (
        "{|card |visa }«{d15}✓»",
        "{|card }«{d4} {d4} {d4} {d3}✓»{| 12/27| 0925}",
        "{|card }«{d4}-{d4}-{d4}-{d3}✓»",
        "«{d4}.{d4}.{d4}.{d3}✓»",
    ),
    "phone": (
        "{|call |tel: }«{|+1 }({d3}) {d3}-{d4}»",
        "{|call |phone: }«{|1-}{d3}-{d3}-{d4}»",
        "{|call |fax }«{d3}.{d3}.{d4}»",
        "{|tel. }«+{d2} {d2-3} {d3-4} {d4}»",
        "{call|phone:|tel:|mobile} «0{d2-4}{ |/|-}{d6-7}»",
    ),
    "secret": (
        '{token|TOKEN|api_key|secret|key}{ = |=|: }"«{h24-48}»"',
        '{token|TOKEN|SECRET|password}{ = |=|: }"«{x12-40}»"',
        '{TOKEN|KEY} = "«{H32-40}»"',
        "{password|passwd|PASSWORD|secret|token}{=|=|: }«{h10-24}»",
        "{password|Password|PASSWORD|api_key}{=|: | = }«{x8-24}»",
        "«{AKIA|AKIA|ASIA}{X16}»",
        "«AKIA{U16}»",
        "«{ghp_|sk-|sk_live_}{x23-35}{d1}»",
    ),
    "account": (
        "{|SSN |ssn: }«{d3}-{d2}-{d4}»",
        "{|IBAN |account }«{DE|FR|ES|GB}{d20}»",
        "{|IBAN }«{DE|FR|ES|GB}{d2} {d4} {d4} {d4} {d4} {d2}»",
    ),
    "name": (
        "{Mr|Mrs|Ms|Dr|Prof}{|.} «{W} {W}»",
        "{Mr|Mrs|Ms|Dr|Prof}{|.} «{W}»{,| and| of| is}",
        "{My name is|my name is|Name:|Dear} «{W} {W}»",
    ),
}

HARD_NEGATIVE_TEMPLATES = (
    "{version|Version|release|BY-NC|BY-SA|BY|Apache|{w}} {d1}{|.0|.0|.12|.2.1}",
    "{w}, version {d1}.",
    "{w} {d1-7}",
    "{19|20}{d2}{|-03-17|-11-02|-2021}",
    "{d1-2}{/|.}{d2}{/|.}20{d2}",
    "{d1-2}:{d2}{|:07}",
    "{$|€|}{d1-3},{d3}{|.50|,000}",
    "{d1-2}.{d1-4}{%| kg| km|}",
    "{d1-3} {d1-4} {d1-3} {d1-3} {d2-4}",
    "{pages |pp. |}{d2-3}-{d3}",
    "{|order |invoice }{d15}✗",
    "{{d4} {d4} {d4} {d3}|{d4}-{d4}-{d4}-{d3}}✗",
    "{|build }{{d1-3}.{d1-3}.{d1-3}.{3|5|9}{d2}|{4|7|9}{d2}.{d1-3}.{d1-3}.{d1-3}}",
    "+{d1-2}{| {d2-4}|.{d1}}",
    "{|order |no. }{d8-12}",
    "ISBN 978-{d1}-{d3}-{d5}-{d1}",
    "{|commit |sha1 }{h40}",
    "{U1-3}{|-}{d1-3}{|-Clause}",
    "{w}{d1-3}",
    "{@|@ }{w}",
    "{the|a} dot {w}",
    "Dear {Sir|Madam|All|Team|Customer}",
    "{the key|a secret|the token}: {w} {w}",
)

_CHARACTER_SETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "H": string.digits + "ABCDEF",
    "x": string.digits + string.ascii_letters,
    "X": string.ascii_uppercase + "234567",
    "U": string.ascii_uppercase,
}

# Sampling weights for the separator that follows a word or value.
_SEPARATOR_WEIGHTS = {" ": 90, ", ": 9, ". ": 9, ".\n": 6, "\n": 3, "!! ": 3, " at ": 2}
_SEPARATOR_WEIGHTS |= dict.fromkeys(
    ["### ", "&&& ", "*** ", " | ", ") ", "; ", "? "], 1
)


def generate_synthetic_examples(
    words: Sequence[str], num_examples: int
) -> list[Example]:
    """Generate lines of ``words`` and random words, each with one or two entities or hard negatives."""
    rng = random.Random(0)

    def sample_word() -> str:
        if words and rng.random() < 0.4:
            return rng.choice(words)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    def expand_placeholder(match: re.Match) -> str:
        if charset_spec := re.fullmatch(r"(\w)(\d+)-?(\d*)", match[1]):
            length = rng.randint(
                int(charset_spec[2]), int(charset_spec[3] or charset_spec[2])
            )
            return "".join(rng.choices(_CHARACTER_SETS[charset_spec[1]], k=length))
        if match[1] in ("w", "W"):
            return sample_word() if match[1] == "w" else sample_word().capitalize()
        return rng.choice(match[1].split("|"))

    def sample_separator() -> str:
        return rng.choices(list(_SEPARATOR_WEIGHTS), list(_SEPARATOR_WEIGHTS.values()))[
            0
        ]

    def generate_filler() -> str:
        cases = rng.choices([str.lower, str.capitalize, str.upper], [16, 3, 1], k=9)
        return "".join(
            case(sample_word()) + sample_separator()
            for case in cases[: rng.choice([0, 2, 3, 3, 9])]
        )

    examples = []
    for _ in range(num_examples):
        text, spans = generate_filler(), []
        for _ in range(rng.choice([1, 1, 2])):
            kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.6 else None
            value = rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES))
            while "{" in value:
                value = re.sub(r"\{([^{}]*)\}", expand_placeholder, value)
            value = re.sub("[0-9 .-]+([✓✗])", _fill_check_digit, value)
            if kind:
                open_index, close_index = (
                    len(text) + value.index(marker) for marker in "«»"
                )
                spans.append(Span(kind, open_index, close_index - 1))
            text += re.sub("[«»]", "", value) + sample_separator() + generate_filler()
        examples.append((text, spans))
    return examples


def _fill_check_digit(match: re.Match) -> str:
    candidates = (match[0][:-1] + digit for digit in string.digits)
    return next(
        number
        for number in candidates
        if passes_luhn(extract_digits(number)) == (match[1] == "✓")
    )
