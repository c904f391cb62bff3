"""Test chunked byte-level BPE against whole-text encoding by the ``tokenizers`` library."""

import random

import pytest
from tiktoken import Encoding
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tillhouse.llm.byte_pairs import SLICE_CHARS, load_encoding, encode_ordinary_text
from tillhouse.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="module")
def encoding() -> Encoding:
    return load_encoding(
        "byte_bpe_50k.tiktoken", ["<|endoftext|>", "</s>", "<|endoftext|>"]
    )


def test_chunked_encoding_matches_reference_tokenizer(encoding):
    reference = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    fragments = [
        "a",
        "é",
        "'s",
        "12",
        ".",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\N{NO-BREAK SPACE}",
    ]
    random_text = "".join(random.Random(1).choices(fragments, k=20 * SLICE_CHARS))
    for text in ("", generate_text(5_000, 1), random_text):
        assert encode_ordinary_text(encoding, text) == reference.encode(text).ids


def test_edge_case_texts_and_long_words_round_trip_without_special_tokens(encoding):
    assert encoding.encode_single_token("</s>") == 50_257
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "</s><|endoftext|>",
        " " * 1_200_000 + "é" * 50_000,
    ]:
        ids = encode_ordinary_text(encoding, text)
        assert encoding.decode(ids) == text
        assert max(ids, default=0) < 50_256
