"""Tests for the suffix tree language model, using a dict-based reference and held-out texts."""

import functools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from salesvane.llm import entry_lookup, key_filter, language_model, queries
from salesvane.llm.language_model import COMMON_ENTRIES, fit_language_model, score_texts
from salesvane.llm.suffix_tree import encode_symbols
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    generate_text,
)
from tests.support import get_sample_dir


def symbols(text: str | None) -> tuple:
    return "start", *(text or "").encode().lower().split(), "end"


class ReferenceContextTree:
    """Reference model with contexts of up to three words and successors seen at least four times."""

    def __init__(self, texts: list[str | None]):
        self.counts = Counter(
            text[start : start + length]
            for text in map(symbols, texts)
            for length in range(1, 5)
            for start in range(len(text) - length + 1)
        )
        self.words = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != ("start",)
        ]
        self.tokens = sum(self.counts[word,] for word in self.words)
        self.listed = {}
        for ngram, count in self.counts.items():
            if count >= 4 and len(ngram) > 1:
                self.listed.setdefault(ngram[:-1], []).append(ngram[-1])
        self.probability = functools.cache(self._probability)
        divergent_contexts = filter(self._diverges, self.listed)
        self.nodes = {()} | {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }

    def _probability(self, context: tuple, word) -> float:
        if not context:
            return (self.counts[word,] + 0.1) / (
                self.tokens + 0.1 * (len(self.words) + 1)
            )
        backoff_prob = self.probability(context[1:], word)
        successors = self.listed[context]
        if word in successors:
            smoothed_count = self.counts[*context, word] - 0.9 + 10 * backoff_prob
            return smoothed_count / (self.counts[context] + 10)
        context_mass, backoff_mass = (
            sum(self.probability(c, w) for w in successors)
            for c in (context, context[1:])
        )
        return backoff_prob * (1 - context_mass) / (1 - backoff_mass)

    def _diverges(self, context: tuple) -> bool:
        vocabulary = [*self.words, "unseen"]
        context_probs, backoff_probs = (
            [self.probability(c, w) for w in vocabulary] for c in (context, context[1:])
        )
        assert sum(context_probs) == pytest.approx(1)
        kl_divergence = sum(
            p * math.log(p / q) for p, q in zip(context_probs, backoff_probs)
        )
        return self.counts[context] * kl_divergence > 2 * len(self.listed[context])

    def score(self, text: str | None, max_context_length: int) -> float:
        text, log_prob = symbols(text), 0
        for position in range(1, len(text)):
            suffixes = (
                text[max(position - length, 0) : position]
                for length in range(max_context_length, -1, -1)
            )
            context = next(suffix for suffix in suffixes if suffix in self.nodes)
            log_prob += math.log10(self.probability(context, text[position]))
        return log_prob


@pytest.mark.parametrize(
    "common_entries, blocks",
    [(COMMON_ENTRIES, key_filter.MOST_BLOCKS), (20, 1)],
    ids=["all in the tasks", "mostly joined, past a full filter"],
)
def test_scores_match_reference_model(as_if_large, monkeypatch, common_entries, blocks):
    monkeypatch.setattr(key_filter, "MOST_BLOCKS", blocks)
    rng = random.Random(1)
    phrases = [
        "New York City",
        "old york road",
        "a new day",
        "in new york state",
        "so",
        "the end",
    ]
    texts = [
        " ".join([*rng.choices(phrases, k=9), generate_text(n, 6, 200)])
        for n in range(90)
    ]
    train_records = [*enumerate(texts[:70]), *EDGE_CASE_ROWS]
    held_out_texts = [*texts[70:], "unheard " * 20_000]
    records = train_records + list(enumerate(held_out_texts, start=70))
    reference = ReferenceContextTree([text for _, text in train_records])
    assert max(map(len, reference.nodes)) == 3 and len(reference.nodes) < len(
        reference.listed
    )

    model = fit_language_model(
        documents(as_if_large, train_records), common_entries=common_entries
    )
    assert 0 < len(model.tree.keys) <= common_entries
    result_rows = collect_and_check_rows(
        score_texts(documents(as_if_large, records), model)
    )
    assert len(result_rows) == len(records) and model.tree.tokens == reference.tokens
    for row in result_rows:
        tokens = symbols(row["text"])[1:]
        assert row["n_tokens"] == len(tokens)
        assert row["n_known"] == sum((token,) in reference.counts for token in tokens)
        assert row["base_score"] == pytest.approx(
            reference.score(row["text"], 0), rel=1e-9
        )
        assert row["score"] == pytest.approx(reference.score(row["text"], 3), rel=1e-9)


def test_learns_phrase_seen_four_times_in_millions_of_tokens(spark):
    filler_docs = spark.range(420).selectExpr(
        "id AS doc_id", "repeat('x ', 10000) AS text"
    )
    phrase_docs = spark.range(420, 424).selectExpr(
        "id AS doc_id", "'over the old bridge' AS text"
    )
    model = fit_language_model(filler_docs.union(phrase_docs))
    assert model.tree.tokens > 4_000_000
    gains = [
        row.score - row.base_score for row in score_texts(phrase_docs, model).collect()
    ]
    assert len(gains) == 4 and min(gains) > 20


def test_repeated_key_is_shuffled_once_per_document(spark, monkeypatch):
    model = fit_language_model(
        documents(spark, [(1, "a rare word")]), 1, common_entries=0
    )
    staged_row_counts, key_frequencies = [], []

    def spy_summed_entries(lookup_df, *args):
        staged_row_counts.append(lookup_df.count())
        request_batches = entry_lookup._build_lookup_requests(
            3, iter(lookup_df.toArrow().to_batches())
        )
        key_frequencies.extend(
            count
            for batch in request_batches
            for count in batch["times"].flatten().to_pylist()
        )
        return entry_lookup.summed_entries(lookup_df, *args)

    monkeypatch.setattr(language_model, "summed_entries", spy_summed_entries)
    docs = documents(spark, [(doc_id, "rare " * 20_000) for doc_id in range(40)])
    result_rows = collect_and_check_rows(score_texts(docs, model))
    assert [row["n_known"] for row in result_rows] == [20_001] * 40
    assert [row["score"] for row in result_rows] == pytest.approx(
        [20_001 * math.log10(1.1 / 4.5)] * 40
    )
    assert sum(staged_row_counts) == 40 and max(staged_row_counts) < 30
    assert key_frequencies.count(20_000) == 40 and len(key_frequencies) <= 6 * 40


def test_word_keys_do_not_collide_at_any_word_length():
    words = [
        char * n + suffix
        for char in "a\x00é"
        for n in range(80)
        for suffix in "aAb\x00\x1c"
    ]
    texts = ["", *words, " \t\n\x0b\x0c\r".join(words), " "]
    keys = encode_symbols(pa.array(texts)).keys.tolist()
    pairs = set(
        zip([symbol for text in texts for symbol in symbols(text)], keys, strict=True)
    )
    assert len(pairs) == len(dict(pairs)) == len(set(keys))


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_and_check_rows(score_texts(documents(spark, []), model)) == []
    [row] = collect_and_check_rows(
        score_texts(documents(spark, [(1, "any words")]), model)
    )
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, 0)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark):
    result_rows = queries.language_model_scores(
        spark, get_sample_dir("sf0.01")
    ).collect()
    held_out = [row for row in result_rows if row.held_out]
    assert result_rows[0].train_tokens == sum(
        row.n_tokens for row in result_rows if not row.held_out
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
