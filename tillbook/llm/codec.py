"""Byte-level BPE encoding and decoding for batches of texts within a task.

Texts are split into *chunks*: a run of whitespace followed by a run of non-whitespace. Tokens never span chunks,
and a few distinct chunks make up most of a corpus, so each worker encodes a chunk once and caches its token IDs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tillbook.llm import flat
from tillbook.llm.merges import MergeTable

ID_TYPE = np.dtype("<u4")

# Pattern used by the byte-level pre-tokenizer to split text into words.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Token strings use one character per byte: printable bytes map to themselves, the rest to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | {
    0x100 + index: byte for index, byte in enumerate(_OTHER_BYTES)
}
# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = np.array([0x80, 0x81, 0x9A, 0xC2], np.uint8)
# Normalizers whose output for a chunk does not depend on the surrounding text.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_NON_LATIN_PATTERN = regex.compile(r"[^\x00-\u024f]")
_REMEMBERED_BYTES = 32 << 20


@lru_cache(maxsize=1)
def codec_of(description: str) -> Codec:
    """Return the codec for a tokenizer JSON string. Workers reuse the codec and its chunk cache across tasks."""
    return Codec(description)


class Codec:
    """BPE codec that matches the ``tokenizers`` library's output, without truncation, padding or post-processing.

    The library is used only to normalize text and to pre-tokenize scripts on which Unicode versions disagree.
    Raises ``ValueError`` if the tokenizer config has an unsupported setting.
    """

    def __init__(self, description: str) -> None:
        config = json.loads(description)
        _check_supported(config)
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        self._pattern = _word_pattern(config["pre_tokenizer"])
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_pattern = (
            regex.compile(r"(\L<tokens>)", tokens=list(self._added))
            if self._added
            else None
        )
        preprocessor = Tokenizer.from_str(
            json.dumps(
                config
                | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
            )
        )
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer

        alphabet = [
            chr(code_point)
            for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array(
            [
                vocabulary[char + (model.get("end_of_word_suffix") or "")]
                for char in alphabet
            ]
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            np.array(
                [[vocabulary[part] for part in (a, b, a + b)] for a, b in pairs],
                np.int64,
            )
        )
        self._joinable = np.zeros((256, 256), bool)
        for left, right in pairs:
            self._joinable[
                _CODE_POINT_TO_BYTE[ord(left[-1])], _CODE_POINT_TO_BYTE[ord(right[0])]
            ] = True

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        to_bytes, self._separator = (
            (_token_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )
        self._known_chunks = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the per-text offsets into them."""
        data, byte_offsets = flat.flatten_bytes(texts)
        chunk_offsets = _chunk_bounds(data, byte_offsets)
        chunks = (
            flat.to_binary_array(data, chunk_offsets)
            .cast(pa.binary())
            .dictionary_encode()
        )
        id_bytes, id_offsets = flat.flatten_bytes(
            self._recall(chunks.dictionary).take(chunks.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(chunk_offsets, byte_offsets)]
            // ID_TYPE.itemsize,
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token IDs. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, offsets = flat.flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        if token_bytes.null_count:
            offsets = flat.lengths_to_bounds(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes.drop_null()), self._separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token IDs of each chunk, encoding and caching any misses. Chunks must be distinct."""
        if self._known_chunks.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            # Frequent chunks tend to be cached early, so evict the newer half.
            half = len(self._known_chunks) // 2
            self._known_chunks, self._known_ids = (
                self._known_chunks[:half],
                self._known_ids[:half],
            )
        input_indices = pc.index_in(self._known_chunks, value_set=chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_chunks) + np.arange(len(misses))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_chunks(chunks.take(misses))]
        )
        self._known_chunks = pa.concat_arrays([self._known_chunks, chunks.take(misses)])
        return self._known_ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words: list[bytes] = []
        word_offsets = [0]
        added_indices = []
        added_ids = []
        for chunk in chunks.to_numpy(zero_copy_only=False):
            text = chunk.decode(errors="replace")
            if self._added_pattern and self._added_pattern.search(text):
                *parts, text = self._added_pattern.split(text)
                for prefix, token in zip(parts[::2], parts[1::2]):
                    # Insert a one-byte placeholder for the added token.
                    words += [*self._words(prefix), b" "]
                    added_indices.append(len(words) - 1)
                    added_ids.append(self._added[token])
            words += self._words(text)
            word_offsets.append(len(words))
        data, byte_offsets = flat.flatten_bytes(pa.array(words, pa.large_binary()))
        tokens = self._merge_words(data, byte_offsets)
        tokens[byte_offsets[added_indices]] = added_ids
        starts = np.flatnonzero(tokens >= 0)
        id_offsets = (
            np.searchsorted(starts, byte_offsets[word_offsets]) * ID_TYPE.itemsize
        )
        return flat.to_binary_array(tokens[starts].astype(ID_TYPE), id_offsets).cast(
            pa.binary()
        )

    def _words(self, text: str) -> Iterator[bytes]:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        if text.isascii() or not _NON_LATIN_PATTERN.search(text):
            return map(str.encode, self._pattern.findall(text))
        return (
            _token_bytes(word) for word, _ in self._pre_tokenizer.pre_tokenize_str(text)
        )

    def _merge_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        symbols = np.where(is_last, self._final_ids[data], self._inner_ids[data])
        # Split words between bytes that no merge rule joins, so even very long words need few merge rounds.
        is_last[:-1] |= ~self._joinable[data[:-1], data[1:]]
        return self._merges.merge(symbols, is_last)


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets: text boundaries, and wherever ASCII whitespace follows definite non-whitespace."""
    is_space = flat.is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(token: str) -> bytes:
    try:
        return bytes(_CODE_POINT_TO_BYTE[ord(char)] for char in token)
    except KeyError:
        return token.encode()


def _component_steps(component: dict | None, field: str) -> list[dict]:
    if component is None:
        return []
    return component[field] if component["type"] == "Sequence" else [component]


def _word_pattern(pre_tokenizer: dict | None) -> regex.Pattern:
    match _component_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not any(
            regex.search(r"\S\s", word)
            for word in regex.findall(pattern, "a b\nc. d.\n1 2\n")
        ):
            return regex.compile(pattern)
    raise ValueError(
        "unsupported tokenizer: its words must be bytes, and must end before white space"
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "dropout": model.get("dropout"),
        "a prefix on inner tokens": model.get("continuing_subword_prefix"),
        "words that skip merging": model.get("ignore_merges"),
        "this normalizer": any(
            step not in _LOCAL_NORMALIZERS
            for step in _component_steps(config["normalizer"], "normalizers")
        ),
        "this decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        "added tokens with white space or options": any(
            regex.search(r"\s", token["content"]) or any(map(token.get, token_options))
            for token in config["added_tokens"]
        ),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"unsupported tokenizer: {', '.join(compress(unsupported, unsupported.values()))}"
        )
