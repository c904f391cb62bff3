"""Test the array kernels against pure Python references on Hypothesis-generated inputs."""

import os
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_TEXTS, grams, generate_text, split
from tillhouse.llm.additive import fit_additive
from tillhouse.llm.alignment import GAP, MATCH, MISMATCH, local_alignment
from tillhouse.llm.arrays import RaggedArray, hash_family, mix64, overlapping_pairs
from tillhouse.llm.batches import split_batch
from tillhouse.llm.chat_template import ChatTemplate
from tillhouse.llm.compact_windows import CompactWindows
from tillhouse.llm.labelled import sigmoid
from tillhouse.llm.logistic import fit_logistic
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.packing import pack_bins_by_dot_product
from tillhouse.llm.tokenizing import WordCache, resolve_tokenizer_path
from tillhouse.llm.toxicity import NGRAM_SIZES, hash_char_ngrams
from tillhouse.llm.words import hash_shingles, split_words, vocabulary

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def text_strategy(*fragments: str):
    return st.lists(st.sampled_from(fragments), max_size=30).map("".join)


BATCHES = st.lists(
    text_strategy("a", "B", "é", "\0", "a" * 15, " ", "\n", "\t"),
    min_size=1,
    max_size=6,
)


def assert_hashes_match_equality(hashes: RaggedArray, expected: list[list]) -> None:
    """Assert that two items share a hash if and only if they are equal."""
    assert hashes.sizes.tolist() == [len(row) for row in expected]
    items = [item for row in expected for item in row]
    pairs = set(zip(items, hashes.values.tolist(), strict=True))
    assert len(pairs) == len(set(items)) == len(set(hashes.values.tolist()))


@hypothesis_settings
@given(BATCHES)
def test_words_and_shingles_match_regex_reference(texts):
    batch = pa.array(["skipped", *texts])[1:]
    expected = [split(text) for text in texts]
    actual = split_words(batch)
    assert_hashes_match_equality(actual.hashes, expected)
    assert_hashes_match_equality(
        hash_shingles(actual.hashes, 3), [grams(row, 3) for row in expected]
    )
    spans = zip(actual.hashes.rows, actual.starts, actual.stops, strict=True)
    assert [texts[row].encode()[a:b].decode() for row, a, b in spans] == sum(
        expected, []
    )
    codes, vocab = vocabulary(batch)
    assert [vocab.take(codes[row]).to_pylist() for row in range(len(texts))] == expected


@hypothesis_settings
@given(BATCHES)
def test_shingle_sets_ignore_case_and_treat_short_text_as_one_shingle(texts):
    lowercased = [split(text.replace("B", "b")) for text in texts]
    expected = [set(grams(row, 4) or [tuple(row)] * bool(row)) for row in lowercased]
    actual = MinHash(4).shingle_sets(pa.array(texts))
    for i, j in product(range(len(texts)), repeat=2):
        assert len(np.intersect1d(actual[i], actual[j])) == len(
            expected[i] & expected[j]
        )


def test_minhash_match_counts_have_binomial_mean_and_std():
    minhash = MinHash()
    values = mix64(np.arange(500 * 100, dtype=np.uint64)).reshape(500, 100)
    signatures_a, signatures_b = (
        minhash.signatures(
            RaggedArray.of_sizes(subset.ravel(), np.full(500, 90))
        ).values.reshape(500, -1)
        for subset in (values[:, :90], values[:, 10:])
    )
    match_counts = (signatures_a == signatures_b).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * minhash.hashes, abs=1)
    assert match_counts.std() == pytest.approx(
        (0.8 * 0.2 * minhash.hashes) ** 0.5, rel=0.15
    )
    assert match_counts.min() >= minhash.least_agreement


def test_char_ngrams_use_code_points_and_respect_word_boundaries():
    words = ["a", "né", "\N{TEDDY BEAR}bear", "abcdefgh", "bcdef"]
    padded = [f" {word} " for word in words]
    expected = [
        [w[i : i + n] for i in range(len(w)) for n in NGRAM_SIZES if i + n <= len(w)]
        for w in padded
    ]
    assert_hashes_match_equality(hash_char_ngrams(pa.array(words)), expected)


@hypothesis_settings
@given(st.lists(st.lists(st.integers(1, 9), max_size=25), min_size=1, max_size=4))
def test_compact_windows_emit_each_passage_minhash_once(texts):
    hasher = CompactWindows(passage_words=8, hashes=3)
    values = mix64(np.array(sum(texts, []), np.uint64))
    tokens = RaggedArray.of_sizes(values, np.array([len(text) for text in texts]))
    expected = [
        (int((tokens[row][i : i + hasher.width] * a + b).min().view(np.int64)), row, i)
        for a, b in hash_family(hasher.hashes)
        for row, text in enumerate(texts)
        for i in range(len(text) - hasher.width + 1)
    ]
    windows = hasher.windows(tokens).T.tolist()
    actual = [
        (key, row, i) for key, row, start, stop in windows for i in range(start, stop)
    ]
    assert sorted(actual) == sorted(expected)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for (i, item_token), (j, passage_token) in product(
        enumerate(item), enumerate(passage)
    ):
        diagonal = scores[i, j] + (MATCH if item_token == passage_token else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@hypothesis_settings
@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_local_alignment_matches_full_matrix_smith_waterman(item, passage):
    score, start, stop = local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:stop])
    )


@hypothesis_settings
@given(
    text_strategy(
        "<", "[", "\\", "/s>", "s>", "INST]", "/INST]", "|turn|>", "|text|>", "x", "\n"
    )
)
def test_escaping_round_trips_and_leaves_no_control_strings(text):
    template = ChatTemplate()
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not re.search(
        "|".join(map(re.escape, template.markers + template.reserved)), escaped
    )


def test_ordinary_backslashes_are_not_escaped_and_ambiguous_template_raises():
    assert ChatTemplate().escape(r"C:\new <b> a[\d]") == r"C:\new <b> a[\d]"
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=("<<SYS>>",))


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6)), max_size=12).map(sorted)
)
def test_overlapping_pairs_match_brute_force(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    covered = [set(range(start, start + size)) for start, size in spans]
    indices = range(len(spans))
    expected = [
        [a, b] for a in indices for b in indices if a < b and covered[a] & covered[b]
    ]
    assert overlapping_pairs(starts, starts + sizes).T.tolist() == expected


def test_small_word_cache_matches_uncached_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    cache = WordCache(slots=64, capacity=4_000)
    edge_cases = [
        "it's ^ a^b ^^ ^",
        "a<|endoftext|>b 12.5% ΟΔΟΣ",
        "e \N{COMBINING TILDE}\x1c\x85x",
    ]
    for text in [
        *edge_cases,
        *(generate_text(200, seed % 3) for seed in range(9)),
        *EDGE_CASE_TEXTS[1:],
    ]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert cache.encode(tokenizer, pa.array(["", text]))[1].tolist() == expected


def test_resolves_tokenizer_from_filename_or_absolute_path():
    assert resolve_tokenizer_path("/models/own.json") == "/models/own.json"
    assert resolve_tokenizer_path("own.json") == os.path.join(
        os.environ["TOKENIZER_DIR"], "own.json"
    )


def test_dot_product_packing_pairs_complementary_examples():
    long_prompts = [(70, 1, 5)] * 20
    long_answers = [(30, 1, 25)] * 20
    bins = pack_bins_by_dot_product(
        np.array(long_prompts + long_answers).T, np.array([100, 4, 30])
    )
    assert sorted(sorted(i // 20 for i in indices) for indices in bins) == [[0, 1]] * 20


def test_additive_model_needs_pairwise_term_to_learn_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (3_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    baseline, pairwise = (
        fit_additive(features[:2_000], labels[:2_000], num_pairs)
        for num_pairs in (0, 1)
    )
    accuracies = [
        ((m.probabilities(features) > 0.5) == labels)[2_000:].mean()
        for m in (baseline, pairwise)
    ]
    assert pairwise.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.6 and accuracies[1] > 0.97


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(20_000) < sigmoid(features @ [1.5, 0, -0.7] - 1)
    columns = RaggedArray.of_sizes(np.tile(np.arange(3), 20_000), np.full(20_000, 3))
    weights, bias = fit_logistic(columns, features.ravel(), labels, 3, penalty=0.1)
    assert [*weights, bias] == pytest.approx([1.5, 0, -0.7, -1], abs=0.07)


def test_batches_split_by_byte_size_on_row_boundaries():
    texts = ["x" * size for size in (400, 400, 400, 5_000, 0, 400)]
    parts = [
        p["text"].to_pylist()
        for p in split_batch(pa.record_batch({"text": texts}), 1_000)
    ]
    assert sum(parts, []) == texts
    assert all(sum(map(len, part[:-1])) <= 1_000 for part in parts)
