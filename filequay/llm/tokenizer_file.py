"""Load a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
import tokenizers
from pyspark.sql import SparkSession

from filequay.storage import Storage

# The word-splitting regex built into the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabularies map printable bytes to themselves and the rest to successive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in BYTE_TO_UNICODE.items()}

# Characters beyond Latin letters and common punctuation can differ between Unicode versions.
_VERSION_DEPENDENT = re.compile(r"[^\x00-\u024F\u2010-\u2027\u20AC]")


def read_tokenizer(spark: SparkSession, path: str) -> dict:
    """Parse a tokenizer JSON file. A path without a scheme is local to the submitting machine."""
    if "://" in path:
        return json.loads(Storage(spark).read_text(path))
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def spelled_bytes(spelling: str) -> bytes:
    return spelling.translate(_UNICODE_TO_BYTE).encode("latin-1")


class PreTokenizer:
    """Normalizes text and splits it into words for BPE merging, following the tokenizer config.

    Latin text takes a fast path in Python. Other text falls back to the library's normalizer and
    pre-tokenizer, which are slower but use the Unicode tables the vocabulary was built with.
    """

    def __init__(self, config: dict):
        self._steps = list(
            map(_build_normalizer, _steps(config["normalizer"], "normalizers"))
        )
        self._words = regex.compile(_word_pattern(config["pre_tokenizer"]))
        stages = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._front = tokenizers.Tokenizer.from_str(
            json.dumps(stages | {"model": empty_model})
        )

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not _VERSION_DEPENDENT.search(text):
            for step in self._steps:
                text = step(text)
            return self._words.findall(text, concurrent=False)
        if self._steps:
            text = self._front.normalizer.normalize_str(text)
        words = self._front.pre_tokenizer.pre_tokenize_str(text)
        return [spelled_bytes(word).decode() for word, _ in words]


def _steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            replacement = content.replace("\\", "\\\\")
            return partial(regex.compile(pattern).sub, replacement, concurrent=False)
    raise ValueError(f"Unsupported normalizer: {step}")


def _word_pattern(stage: dict | None) -> str:
    match _steps(stage, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {stage}")
