import re
import time
from random import Random

import pytest

from pennyloom.llm import queries, substrings
from pennyloom.llm.substrings import (
    difference_cover,
    deduplicate_substrings,
    with_deduplicated_text,
)
from pennyloom.plain_sql import statement
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from tests.llm.corpora import make_documents_df, random_text, split_words


def reference_deduplicate_substrings(texts, window):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
        seen.update(ngrams)
    return deduplicated


def assert_matches_exhaustive_hashing(spark, texts, window, period=None):
    actual = collect_by_key(
        deduplicate_substrings(make_documents_df(spark, texts), window, period),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    assert {
        doc_id: split_words(text) for doc_id, (text, _, _) in actual.items()
    } == reference_deduplicate_substrings(texts, window)
    assert all(
        len(split_words(text)) == n_words - n_removed
        for text, n_words, n_removed in actual.values()
    )


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (10, 4), (13, 4), (21, 5)]
)
def test_difference_cover_is_minimal_and_covers_all_shifts(period, size):
    cover = difference_cover(period)
    assert len(cover) == size and all(
        any((residue + shift) % period in cover for residue in cover)
        for shift in range(period)
    )


def test_repeated_passages_match_reference_sql(spark, corpus, corpus_sql):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus),
        corpus_sql,
        statement("repeated_passages"),
    )


def test_removes_13_word_but_not_12_word_duplicates_at_every_alignment(spark):
    rng, texts = Random(0), []
    for length in (12, 13):
        for shifts in ((first, second) for first in range(7) for second in range(7)):
            passage = random_text(rng, length)
            texts += [
                f"{random_text(rng, shift)} {passage} {random_text(rng, rng.randrange(3))}"
                for shift in shifts
            ]
    rng.shuffle(texts)
    assert_matches_exhaustive_hashing(spark, dict(enumerate(texts)), 13)


@pytest.mark.parametrize(("window", "period"), [(13, None), (10, 10)])
def test_handles_small_vocabulary_and_frequent_passage_across_chunks(
    spark, monkeypatch, window, period
):
    monkeypatch.setattr(substrings, "_CHUNK_BYTES", 2000)
    rng = Random(1)
    frequent_passage = random_text(Random(2), 20)
    texts = [
        f"{random_text(rng, rng.randrange(40), 2)}\n{rng.choice(['', '', frequent_passage])}"
        for _ in range(300)
    ]
    ids = [rng.getrandbits(64) - 2**63 for _ in texts]
    assert_matches_exhaustive_hashing(
        spark, dict(zip(ids, texts, strict=True)), window, period
    )


def test_deduplication_cleans_up_shuffle_files(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return set(
            re.findall(
                r"shuffle_\w+\.data", disk_block_manager.getAllFiles().mkString(" ")
            )
        )

    initial_files = list_shuffle_files()
    deduplicate_substrings(
        make_documents_df(spark, dict.fromkeys(range(9), random_text(Random(3), 30)))
    )
    deadline = time.monotonic() + 3
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files


def test_preserves_whitespace_extra_columns_and_edge_case_rows(spark):
    cases = [
        (1, "a b c", "a b c"),
        (1, "a b c", "a b c"),
        (2, " x\ta  b\nc y\n\nz ", " x\ty\n\nz "),
        (2, "q r s t u", "q r s t u"),
        (3, "w\n a b c\n", "w"),
        (4, "a b c", ""),
        (5, "m n o m n o", "m n o m n o"),
        (6, None, None),
        (None, "a b c", "a b c"),
    ]
    input_df, expected_df = (
        make_documents_df(spark, [(row[0], row[i]) for row in cases]) for i in (1, 2)
    )
    actual_df = with_deduplicated_text(input_df, window=3)
    assert actual_df.dtypes == input_df.dtypes
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    assert with_deduplicated_text(input_df.limit(0)).isEmpty()
