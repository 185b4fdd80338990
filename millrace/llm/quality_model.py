"""A weakly supervised document quality classifier that needs no human labels.

Overlapping heuristic labelling functions vote on each document or abstain when uncertain.
Expectation-maximisation estimates their accuracies from their agreement (Dawid and Skene, 1979),
giving each document a probability of being good. These soft labels train a linear scorer over
hashed features, which generalises to documents on which the heuristics abstain.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.documents import (
    KEY_SCHEMA,
    select_keyed_texts,
    temp_column_name,
    to_utf8_bytes,
    expand_struct,
)
from millrace.llm.signals import (
    count_bytes,
    get_nonblank_lines,
    measure,
    flag_repeated_words,
)
from millrace.llm.tasks import (
    Columns,
    batch_to_columns,
    map_texts,
    store,
    with_text_result,
)
from millrace.llm.words import Words, mix64

GOOD, BAD = 1, -1
FEATURE_BITS = 18

# Ratios are unreliable below this word count, so most labellers abstain on shorter texts.
_LABELLER_MIN_WORDS = 20

_LETTER_STARTS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'”»。！？")

# Word shape features preserve punctuation and map letters and digits to their character class.
_BYTE_TO_SHAPE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"9" * 10 + b"a" * 154,
    ),
    np.uint8,
).astype(np.uint64)


class Labeller(NamedTuple):
    """A labelling function that votes when `value` reaches the `good` or `bad` threshold, and otherwise abstains."""

    name: str
    value: Callable[[dict[str, np.ndarray]], np.ndarray]
    good: float
    bad: float
    min_words: int = _LABELLER_MIN_WORDS

    def vote(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        scaled_value = (self.value(counts) - self.bad) / (self.good - self.bad)
        return np.select(
            [counts["n_words"] < self.min_words, scaled_value >= 1, scaled_value <= 0],
            [0, GOOD, BAD],
        )


def _make_ratio_fn(
    numerator: str, denominator: str
) -> Callable[[dict[str, np.ndarray]], np.ndarray]:
    return lambda counts: counts[numerator] / np.maximum(counts[denominator], 1)


LABELLERS = (
    Labeller("length", lambda counts: counts["n_words"], good=50, bad=5, min_words=0),
    Labeller("symbols", _make_ratio_fn("n_symbols", "n_words"), good=0.02, bad=0.1),
    Labeller("letters", _make_ratio_fn("n_letters", "word_chars"), good=0.9, bad=0.8),
    Labeller("capitals", _make_ratio_fn("n_capitals", "word_chars"), good=0.1, bad=0.3),
    Labeller(
        "exclamations", _make_ratio_fn("n_exclamations", "n_words"), good=0.03, bad=0.2
    ),
    Labeller(
        "plain_words", _make_ratio_fn("n_plain_words", "n_words"), good=0.7, bad=0.55
    ),
    Labeller(
        "repeated_phrases",
        _make_ratio_fn("n_repeat_words", "n_words"),
        good=0.1,
        bad=0.3,
    ),
    Labeller(
        "repeated_lines", _make_ratio_fn("n_dup_lines", "n_lines"), good=0.2, bad=0.4
    ),
    Labeller(
        "finished_lines",
        _make_ratio_fn("n_finished_lines", "n_lines"),
        good=0.9,
        bad=0.4,
    ),
    # Vocabulary size grows as a power of text length (Heaps' law).
    Labeller(
        "vocabulary",
        lambda counts: counts["n_distinct"] / (1 + counts["n_words"]) ** 0.8,
        1.2,
        0.8,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the scorer's weight for each feature bucket."""

    labels: LabelModel
    weights: np.ndarray


def fit_label_model(
    votes: np.ndarray, doc_counts: np.ndarray, max_steps: int = 200
) -> LabelModel:
    """Run expectation-maximisation over distinct rows of `votes`, weighted by `doc_counts`.

    Low-quality documents usually fail only one heuristic, so any row with a BAD vote is initially
    labelled bad. Laplace smoothing keeps all estimates away from 0 and 1.
    """
    posterior = 1.0 - (votes == BAD).any(axis=1)
    for _ in range(max_steps):
        good_counts = doc_counts * posterior
        bad_counts = doc_counts * (1 - posterior)
        model = LabelModel(
            (good_counts.sum() + 1) / (doc_counts.sum() + 2),
            (good_counts @ (votes == GOOD) + 1) / (good_counts @ (votes != 0) + 2),
            (bad_counts @ (votes == BAD) + 1) / (bad_counts @ (votes != 0) + 2),
        )
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(prev_posterior, posterior):
            break
    return model


def train(
    docs: DataFrame, max_documents: int = 20_000, max_words: int = 5_000_000
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the scorer on a sample of them.

    The sample is selected by hash and limited by `max_documents` and `max_words`. Each document's
    word count is capped at the number of feature buckets, which bounds its feature vector size.
    Votes are collected as distinct patterns, of which there are at most `3 ** len(LABELLERS)`.
    Duplicate rows count once, and input with no words produces a scorer with all-zero weights.
    """
    votes_df = map_texts(
        select_keyed_texts(docs),
        _label_block,
        f"{KEY_SCHEMA}, n_words long, votes binary",
    )
    votes_df = store(votes_df.distinct())
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    label_model = fit_label_model(
        _decode_votes([row[0] for row in patterns]),
        np.array([row[1] for row in patterns]),
    )

    hash_expr = "xxhash64(doc, variant)"
    candidates = (
        votes_df.selectExpr(f"{hash_expr} AS draw", "n_words")
        .orderBy("draw")
        .limit(max_documents)
        .toArrow()
    )
    within_budget = (
        np.cumsum(np.minimum(candidates["n_words"].to_numpy(), 1 << FEATURE_BITS))
        <= max_words
    )
    sample_filter = (
        f"{hash_expr} <= {candidates['draw'].to_numpy()[within_budget].max()}L"
        if within_budget.any()
        else "false"
    )
    schema = f"{KEY_SCHEMA}, votes binary, buckets binary, values binary"
    sample = map_texts(
        select_keyed_texts(docs).filter(sample_filter).distinct(),
        _featurize_block,
        schema,
    ).toArrow()
    sample = sample.sort_by(
        [("variant", "ascending"), ("doc", "ascending")]
    ).to_pydict()
    examples = [
        (np.frombuffer(buckets, np.int32), np.frombuffer(values, np.float32))
        for buckets, values in zip(sample["buckets"], sample["values"], strict=True)
    ]
    return QualityModel(
        label_model,
        _fit_scorer(examples, label_model.posterior(_decode_votes(sample["votes"]))),
    )


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add `quality_score`, the probability that a document is good, and `kept`, true if it reaches `threshold`.

    Rows are scored without a shuffle. Null texts and texts with no words score 0. See `documents`
    for other edge cases.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_blocks(blocks: Iterator[list[bytes]]) -> Iterator[Columns]:
        for words in map(Words, blocks):
            text_indices, buckets, values = compute_hashed_features(words)
            margins = np.bincount(
                text_indices,
                broadcast_weights.value[buckets] * values,
                len(words.counts),
            )
            scores = _sigmoid(margins) * (words.counts > 0)
            yield {"quality_score": scores, "kept": scores >= threshold}

    result_col = temp_column_name()
    return expand_struct(
        with_text_result(
            docs,
            result_col,
            to_utf8_bytes("text"),
            score_blocks,
            "quality_score double, kept boolean",
        ),
        result_col,
    )


def compute_hashed_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and value of each feature, sorted by text index.

    Each word contributes three features: its hash, its shape, and whether it equals the next word or
    is part of a repeated phrase. Values are the square root of the fraction of words with that feature.
    """
    raw = np.frombuffer(words.raw, np.uint8)
    shapes = (
        _BYTE_TO_SHAPE[raw[words.starts]] << np.uint64(8)
        | _BYTE_TO_SHAPE[raw[words.ends - 1]]
    )
    equals_next = np.zeros(len(words), np.bool_)
    bigram_starts = words.window_starts(2)
    equals_next[bigram_starts] = (
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    )
    repetition = (2 * flag_repeated_words(words) + equals_next).astype(np.uint64)
    buckets = np.stack((words.hashes, mix64(shapes), mix64(repetition))) >> np.uint64(
        64 - FEATURE_BITS
    )
    feature_keys, counts = np.unique(
        words.text_of << FEATURE_BITS | buckets.view(np.int64), return_counts=True
    )
    text_indices = feature_keys >> FEATURE_BITS
    values = np.sqrt(counts / words.counts[text_indices], dtype=np.float32)
    return (
        text_indices,
        (feature_keys - (text_indices << FEATURE_BITS)).astype(np.int32),
        values,
    )


def _compute_votes(texts: Sequence[bytes], words: Words) -> list[bytes]:
    raw = np.frombuffer(words.raw, np.uint8)
    vocab_keys = np.sort(
        words.text_of << 32 | (words.hashes >> np.uint64(32)).view(np.int64)
    )
    vocab_keys = vocab_keys[np.diff(vocab_keys, prepend=-1) != 0]
    is_plain_word = (
        _BYTE_TO_SHAPE[raw[words.ends - 1]] == ord("a")
    ) & ~flag_repeated_words(words)
    punctuated_line_counts = [
        sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in get_nonblank_lines(text))
        for text in texts
    ]
    counts = measure(texts, words) | {
        "n_letters": count_bytes(texts, _LETTER_STARTS),
        "n_capitals": count_bytes(texts, string.ascii_uppercase.encode()),
        "n_exclamations": count_bytes(texts, b"!"),
        "n_plain_words": words.sum_by_text(is_plain_word),
        "n_distinct": np.bincount(vocab_keys >> 32, minlength=len(texts)),
        "n_finished_lines": np.array(punctuated_line_counts),
    }
    votes = np.column_stack([labeller.vote(counts) for labeller in LABELLERS]).astype(
        np.int8
    )
    return [row.tobytes() for row in votes]


def _decode_votes(votes: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(votes), np.int8).reshape(-1, len(LABELLERS))


def _label_block(block: pa.RecordBatch) -> Iterator[Columns]:
    texts = block["text"].to_pylist()
    words = Words(texts)
    yield batch_to_columns(block) | {
        "n_words": words.counts,
        "votes": _compute_votes(texts, words),
    }


def _featurize_block(block: pa.RecordBatch) -> Iterator[Columns]:
    texts = block["text"].to_pylist()
    words = Words(texts)
    text_indices, buckets, values = compute_hashed_features(words)
    row_slices = [
        slice(*bounds)
        for bounds in pairwise(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
    ]
    yield batch_to_columns(block) | {
        "votes": _compute_votes(texts, words),
        "buckets": [buckets[row_slice].tobytes() for row_slice in row_slices],
        "values": [values[row_slice].tobytes() for row_slice in row_slices],
    }


def _fit_scorer(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    epochs: int = 8,
    learning_rate: float = 1.0,
) -> np.ndarray:
    """Fit logistic regression on soft labels using stochastic gradient descent with learning rate decay."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    shuffle = np.random.default_rng(0).permutation
    for epoch in range(1, epochs + 1):
        for index in shuffle(len(examples)):
            buckets, values = examples[index]
            weights[buckets] += (
                learning_rate
                / epoch
                * (targets[index] - _sigmoid(weights[buckets] @ values))
                * values
            )
    return weights


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
