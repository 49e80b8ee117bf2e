"""Readers for the vocabulary files of public tokenizers."""

import base64
import json
import os
from pathlib import Path

# Bytes that map to their own code point in a byte-level vocabulary; the rest map to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Resolve `name` in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def read_pieces(path: str | Path) -> list[bytes]:
    """Read tokens from a rank file with one base64-encoded token and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


def read_byte_level_bpe(path: str | Path) -> tuple[dict[bytes, int], dict[str, int]]:
    """Read the token-to-id mappings for regular and special tokens from a tokenizer JSON file.

    Only plain byte-level BPE with ids in merge order is supported, because the ids then double as
    merge ranks. Any other tokenizer raises an error.
    """
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added = tokenizer["added_tokens"]
    is_supported = (
        model["type"] == "BPE"
        and not tokenizer["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(f"the ids of {path} do not follow the order of its merges")
    special_tokens = {token["content"]: token["id"] for token in added}
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    regular_tokens = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    return regular_tokens, special_tokens
