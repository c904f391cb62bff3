"""Byte-level BPE from a ``tiktoken`` rank file. Any text round-trips losslessly."""

import base64
import re
from collections.abc import Sequence

from tiktoken import Encoding

from tillhouse.llm.tokenizing import resolve_tokenizer_path

# The GPT-2 pre-tokenization pattern, applied before byte-pair merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SLICE_CHARS = 8_192

_SLICE = re.compile(
    rf"(?s).{{1,{SLICE_CHARS}}}(?:\Z|(?<=\S)(?=[ \n]))|.{{{SLICE_CHARS}}}"
)


def load_encoding(
    file: str, special_tokens: Sequence[str], pattern: str = SPLIT_PATTERN
) -> Encoding:
    """Load the vocabulary in ``file``, assigning ``special_tokens`` the ids after its last rank."""
    with open(resolve_tokenizer_path(file), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    indexed_tokens = enumerate(dict.fromkeys(special_tokens), max(ranks.values()) + 1)
    special_ids = {token: token_id for token_id, token in indexed_tokens}
    return Encoding(
        file, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_ids
    )


def encode_ordinary_text(encoding: Encoding, text: str) -> list[int]:
    """Encode the full text to token ids without emitting special tokens.

    A very long word or run of spaces would overflow the encoder's stack, so the text is encoded in
    chunks. Chunks end on word boundaries, which leaves the ids unchanged, unless there is no
    boundary within ``SLICE_CHARS`` characters.
    """
    token_ids = []
    for chunk in _SLICE.findall(text):
        token_ids += encoding.encode_ordinary(chunk)
    return token_ids
