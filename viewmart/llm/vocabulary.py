"""Load byte-level BPE tokenizer files and pre-tokenize text into the pieces that merges are applied to.

Normalization and pre-tokenization are delegated to the ``tokenizers`` package wherever Unicode tables could differ,
so that results match it exactly. Merging is never delegated: see ``token_counts`` and ``bpe``.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from viewmart.llm.words import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MAX_FILE_BYTES = 64 << 20
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# UTF-8 lead bytes of the characters classified as whitespace in any Unicode version.
_WHITESPACE_LEAD_BYTES = np.frombuffer(
    b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3", np.uint8
)

# Visible Latin and Cyrillic characters: non-combining, with the same case and category in every Unicode version.
_is_normalized = re.compile("[!-~\u00a1-\u024f\u0400-\u045f]+").fullmatch
# Normalizers that leave these characters unchanged.
_NO_OP_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def char_to_byte_map() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte value. Printable bytes map to themselves."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {
        chr(256 + unprintable.index(byte) if byte in unprintable else byte): byte
        for byte in range(256)
    }


def _build_fast_splitter(config: dict) -> Callable[[str], list[str]] | None:
    """Build a fast pre-tokenizer for normalized words if the tokenizer only lowercases and extracts regex matches."""
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    match [step for step in normalizers if step not in _NO_OP_NORMALIZERS], config[
        "pre_tokenizer"
    ].get("pretokenizers"):
        case [{"type": "Lowercase"}], [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            "(" not in pattern
        ):
            find_all = regex.compile(pattern).findall
            byte_to_char = {byte: char for char, byte in char_to_byte_map().items()}
            return lambda word: [
                (
                    piece
                    if piece.isascii()
                    else piece.encode().decode("latin-1").translate(byte_to_char)
                )
                for piece in find_all(word.lower())
                if piece
            ]
    return None


class BoundedCache(dict):
    """Memoize a function for short keys. When full, evict the newest half, since frequent words tend to appear early."""

    def __init__(
        self, function: Callable, max_entries: int = 80_000, max_length: int = 48
    ):
        super().__init__()
        self._function = function
        self._max_entries = max_entries
        self._max_length = max_length

    def __missing__(self, key: Any) -> Any:
        result = self._function(key)
        if len(key) <= self._max_length:
            if len(self) >= self._max_entries:
                for _ in range((len(self) + 1) // 2):
                    self.popitem()
            self[key] = result
        return result


class BatchWordCache:
    """A batched :class:`BoundedCache` for words, backed by two Arrow arrays that use far less memory than a dict."""

    def __init__(
        self,
        function: Callable,
        result_type: pa.DataType,
        max_entries: int = 300_000,
        max_bytes: int = 48,
    ):
        self._function = function
        self._max_entries = max_entries
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def __len__(self) -> int:
        return len(self._words)

    def results(self, distinct_words: pa.Array) -> pa.Array:
        """Return the function's result for each of ``distinct_words``, computing only the cache misses."""
        indices = pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy()
        is_miss = indices < 0
        new_words = distinct_words.filter(is_miss)
        new_results = pa.array(
            map(self._function, new_words.to_pylist()),
            self._results.type,
            size=len(new_words),
        )
        indices = np.where(is_miss, len(self) + np.cumsum(is_miss) - 1, indices)
        batch_results = pa.concat_arrays([self._results, new_results]).take(indices)

        cacheable = np.flatnonzero(
            pc.binary_length(new_words).to_numpy() <= self._max_bytes
        )[: self._max_entries // 2]
        num_retained = (
            len(self)
            if len(self) + len(cacheable) <= self._max_entries
            else self._max_entries // 2
        )
        self._words = pa.concat_arrays(
            [self._words[:num_retained], new_words.take(cacheable)]
        )
        self._results = pa.concat_arrays(
            [self._results[:num_retained], new_results.take(cacheable)]
        )
        return batch_results


class TextChunks(NamedTuple):
    """Dictionary-encoded text chunks that can be tokenized independently.

    Text ``t`` consists of ``distinct[i] for i in uses[bounds[t]:bounds[t + 1]]``.
    """

    distinct: pa.Array
    uses: np.ndarray
    bounds: np.ndarray


class Vocabulary:
    """Tokens and merge rules parsed from the content of a ``tokenizer.json``.

    ``ranks`` maps a pair of token ids to its merge rank, and ``merged`` maps that rank to the resulting token id.
    """

    def __init__(self, content: str):
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)):
            raise ValueError(
                f"only BPE models without {', '.join(_UNSUPPORTED_MODEL_OPTIONS)} are supported"
            )
        for token in added_tokens:
            if any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS)) or re.search(
                r"\s", token["content"]
            ):
                raise ValueError(
                    "added tokens must be matched as they are written, and hold no white space"
                )

        self.word_end = model.get("end_of_word_suffix") or ""
        token_ids = model["vocab"]
        alphabet = ByteLevel.alphabet()
        if not all(
            char in token_ids and char + self.word_end in token_ids for char in alphabet
        ):
            raise ValueError("only byte-level vocabularies are supported")
        self.inner_ids = {char: token_ids[char] for char in alphabet}
        self.final_ids = {char: token_ids[char + self.word_end] for char in alphabet}
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self.tokens = {
            token_id: token
            for token, token_id in (token_ids | self.special_ids).items()
        }
        self.decoder = (config["decoder"] or {}).get("type")

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.ranks = {
            (token_ids[left], token_ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.merged = [token_ids[left + right] for left, right in merges]

        preprocessor_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._split_directly = _build_fast_splitter(config)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._drops_space = not self.pieces(" \t\n\v\f\r")

    def pieces(self, chunk: str) -> list[str | int]:
        """Pre-tokenize text into byte-level pieces (one character per byte), with special tokens replaced by ids."""
        pieces = []
        for part in self._specials.split(chunk):
            if part in self.special_ids:
                pieces.append(self.special_ids[part])
            elif self._split_directly and _is_normalized(part):
                pieces += self._split_directly(part)
            elif part:
                pieces += [piece for piece, _ in self._split(self._normalize(part))]
        return pieces

    def chunks(self, texts: pa.Array) -> TextChunks:
        """Split texts on whitespace and deduplicate the chunks, so each distinct word in a batch is tokenized once."""
        words = Words(texts)
        if self._drops_space:
            values, bounds = words.values(), words.bounds
        else:
            # Attach each space to the following word, and drop the separator that Words appends to each text.
            data = np.frombuffer(words.data, np.uint8)
            space_prefixed = words.starts[
                (data[words.starts - 1] == ord(" "))
                & ~np.isin(data[words.starts], _WHITESPACE_LEAD_BYTES)
            ]
            separator_offsets = words.text_starts - 1
            offsets = np.unique(
                np.concatenate(
                    [space_prefixed - 1, separator_offsets, words.text_starts]
                )
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
            is_content = ~np.isin(offsets[:-1], separator_offsets)
            values = pa.Array.from_buffers(
                pa.large_binary(), len(offsets) - 1, buffers
            ).filter(is_content)
            bounds = np.searchsorted(offsets[:-1][is_content], words.text_starts)
        encoded = values.dictionary_encode()
        return TextChunks(
            encoded.dictionary.view(pa.large_string()),
            encoded.indices.to_numpy(),
            bounds,
        )


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate the tokenizer file at ``path`` (default: the one in ``$TOKENIZER_DIR``) and broadcast its content."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is larger than {_MAX_FILE_BYTES} bytes")
    content = file.read_text(encoding="utf-8")
    Vocabulary(content)
    return spark.sparkContext.broadcast(content)
