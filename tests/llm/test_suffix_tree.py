import math
import tracemalloc
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from pennyloom.llm import queries, suffix_tree
from pennyloom.llm.parcels import decompress_columns
from pennyloom.llm.suffix_tree import SuffixTree
from pennyloom.llm.tasks import map_texts
from pennyloom.plain_sql import statement
from tests.comparing import assert_matches_sql, collect_by_key, collect_rows
from tests.llm.corpora import make_documents_df, in_fold_zero, split_words

END_TOKEN = " "


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the SuffixTree language model."""

    def __init__(self, texts, depth, min_odds, min_divergence):
        self.depth = depth
        self.counts = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.steps(text):
                for context in contexts:
                    self.counts[context][token] += 1
        self.kept = {()}
        for context, next_counts in self.counts.items():
            ratios = {
                word: self.chance(word, context, 1) / self.chance(word, context[1:], 1)
                for word in next_counts
            }
            gain = sum(
                next_counts[word] * math.log(ratios[word]) for word in next_counts
            ) - math.log(min_odds)
            if gain >= min_divergence * next_counts.total():
                self.kept |= {context[start:] for start in range(len(context))}

    def steps(self, text):
        tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
        for i in range(1, len(tokens)):
            yield [
                tokens[start:i] for start in range(max(i - self.depth, 0), i + 1)
            ], tokens[i]

    def chance(self, word, context, n_held_out=0):
        next_counts = self.counts[context]
        count = next_counts[word] - n_held_out
        if not context:
            return (count + 0.1) / (next_counts.total() + 0.1 * (len(next_counts) + 1))
        weight = 4 * max(len(next_counts) - n_held_out * (count == 0), 1)
        return (count + weight * self.chance(word, context[1:], n_held_out)) / (
            next_counts.total() - n_held_out + weight
        )

    def score(self, text):
        longest_matches = (
            (token, next(suffix for suffix in contexts if suffix in self.kept))
            for contexts, token in self.steps(text)
        )
        return sum(
            math.log10(self.chance(token, context))
            for token, context in longest_matches
        )


def make_patterned_text(rng):
    """Generate noise words mixed with phrases whose last word depends on the word three positions earlier."""
    phrases = [
        "Red x y one",
        "blue x y two",
        *(f"n{i}" for i in range(8)),
        f"rare{rng.randrange(200)}",
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(25)))


@pytest.mark.parametrize(
    "shard_size",
    [suffix_tree.TOKENS_PER_SHARD, 300],
    ids=["one key a word", "words spread"],
)
def test_scores_match_reference_model(spark, monkeypatch, shard_size):
    monkeypatch.setattr(suffix_tree, "TRUNK_SHARE", 0.005)
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SHARD", shard_size)
    monkeypatch.setattr(suffix_tree, "_BLOCK_BYTES", 3000)
    rng = Random(0)
    texts = [
        *(make_patterned_text(rng) for _ in range(400)),
        None,
        "",
        "unseen words only",
        "red x y two",
    ]
    reference = ReferenceSuffixTree(
        texts[:300], depth=4, min_odds=1601, min_divergence=0.01
    )
    assert ("red", "x", "y") in reference.kept and ("n1", "n2") not in reference.kept
    assert sum(
        reference.chance(word, ("x", "y")) for word in [*reference.counts[()], "unseen"]
    ) == pytest.approx(1)

    model = SuffixTree.fit(
        make_documents_df(spark, enumerate(texts[:300])), min_odds=1601
    )
    actual = collect_by_key(
        model.score(make_documents_df(spark, enumerate(texts))), "doc_id", "score"
    )
    assert actual == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in enumerate(texts)}
    )


def test_small_source_contexts_are_not_pruned_in_skewed_corpus(spark):
    texts = [*["a b " * 500] * 300, *["uno dos tres"] * 3]
    reference = ReferenceSuffixTree(
        texts, depth=4, min_odds=400_001, min_divergence=0.01
    )
    assert ("uno",) in reference.kept
    model = SuffixTree.fit(make_documents_df(spark, enumerate(texts)))
    assert model.score(
        make_documents_df(spark, [(0, texts[-1])])
    ).first().score == pytest.approx(reference.score(texts[-1]))


def test_skewed_next_word_is_spread_across_shards(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SHARD", 1000)
    rng = Random(1)
    texts = [
        " ".join(f"w{rng.randrange(300)} the" for _ in range(80)) for _ in range(100)
    ]
    model = SuffixTree.fit(make_documents_df(spark, enumerate(texts)), depth=1)
    sizes = [
        len(decompress_columns(row["columns"])[0])
        for row in collect_rows(model.next_words)
    ]
    assert max(sizes) < sum(sizes) / 6


def test_base_scores_match_reference_sql_and_contexts_improve_held_out_scores(
    spark, corpus, corpus_sql, corpus_texts
):
    corpus_sql.register(
        "held_out_ids",
        pa.table(
            {"doc_id": [doc_id for doc_id in corpus_texts if in_fold_zero(doc_id, 10)]}
        ),
    )
    scores_df = spark.createDataFrame(
        queries.language_model_scores(spark, corpus).toArrow()
    )
    assert_matches_sql(
        scores_df.drop("score"), corpus_sql, statement("word_frequency_scores")
    )
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in collect_rows(scores_df)
            if row["held_out"]
        )
        > 0
    )


def test_block_scoring_peak_memory_per_token_is_bounded(spark, monkeypatch):
    model = SuffixTree.fit(make_documents_df(spark, [(0, "w1 w2 w3")]))
    peak_bytes = spark.sparkContext.accumulator(0)

    def spy_map_texts(df, function, *options):
        def measure_peak_memory(block):
            tracemalloc.start()
            result = function(block)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            return result

        return map_texts(df, measure_peak_memory, *options)

    monkeypatch.setattr(suffix_tree, "map_texts", spy_map_texts)
    text = " ".join(f"w{i}" for i in range(999))
    scores_df = model.score(
        make_documents_df(spark, enumerate([text] * 500)).coalesce(1)
    )
    assert collect_by_key(scores_df, "doc_id", "n_tokens", "n_known") == dict.fromkeys(
        range(500), (1000, 4)
    )
    assert 0 < peak_bytes.value / 500_000 < 70


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    documents_df = make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)])
    empty_model = SuffixTree.fit(documents_df.limit(0))
    assert Counter(map(tuple, empty_model.score(documents_df).collect())) == {
        (1, 3, 0, 0, 0): 2,
        (None, 1, 0, 0, 0): 1,
    }
    assert (
        empty_model.train_tokens == 0
        and empty_model.score(documents_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize(
    "share", [1e-9, 0.1, 4], ids=["all trunk", "both", "all twigs"]
)
def test_contexts_and_scores_are_independent_of_trunk_share_and_pass_count(
    spark, monkeypatch, share
):
    monkeypatch.setattr(suffix_tree, "TRUNK_SHARE", share)
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_FITTING_PASS", 4000)
    monkeypatch.setattr(suffix_tree, "BYTES_PER_SCORING_PASS", 15_000)
    rng = Random(2)
    texts = [
        None,
        "",
        *(make_patterned_text(rng) for _ in range(400)),
        "unseen words only",
    ]
    reference = ReferenceSuffixTree(
        texts[:300], depth=4, min_odds=3, min_divergence=0.01
    )
    model = SuffixTree.fit(make_documents_df(spark, enumerate(texts[:300])), min_odds=3)
    assert model.size() == len(reference.kept)
    actual = collect_by_key(
        model.score(make_documents_df(spark, enumerate(texts))), "doc_id", "score"
    )
    assert actual == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in enumerate(texts)}
    )
