"""Encode text with a ``tokenizers`` file, caching token ids per word when the output is the same."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable

from tokenizers import Tokenizer

ID_BYTES = 4
_MAX_CACHED_WORDS = 1_350_000

# The stages of a tokenizer that lowercases, drops whitespace and never merges across it.
_WORDWISE_STAGES = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def load_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Return an encoder from UTF-8 text to little-endian 32-bit ids that adds no special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _is_wordwise(json.loads(tokenizer_json)):
        return lambda text: _encode(tokenizer, text)
    encode_word = _WordIdCache(tokenizer).__getitem__
    return lambda text: b"".join(map(encode_word, text.split()))


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _is_wordwise(config: dict) -> bool:
    stages = [
        *(config["normalizer"] or {}).get("normalizers", []),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    added_token_matches = (
        re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
    )
    return (
        stages == _WORDWISE_STAGES
        and all(added_token_matches)
        and not config["model"].get("dropout")
    )


class _WordIdCache(dict):
    """Cache of token ids for up to ``_MAX_CACHED_WORDS`` words.

    Eviction is LIFO, because the most recently added words tend to be the rarest.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        latin_match = _LATIN_WORD.fullmatch(word.decode(errors="replace"))
        if not latin_match:
            ids = _encode(self._tokenizer, word)
        elif (letters := latin_match[1].lower().encode()) != word:
            ids = self[letters] + self[latin_match[2].encode()]
        else:
            # Skip normalization and splitting, the slowest stages: they leave this word unchanged.
            byte_level_word = (
                latin_match[1]
                if word.isascii()
                else word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            ids = pack_ids([token.id for token in self._merge(byte_level_word)])
        if len(self) >= _MAX_CACHED_WORDS:
            for _ in range(_MAX_CACHED_WORDS // 4):
                self.popitem()
        self[word] = ids
        return ids
