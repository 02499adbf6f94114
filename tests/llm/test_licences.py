from random import Random

import pytest

from pennyloom.llm import queries
from pennyloom.llm.licence_templates import NOTICE_TEMPLATES, Template
from pennyloom.llm.licences import scan_licences
from pennyloom.llm.suffix_automaton import SuffixAutomaton
from pennyloom.plain_sql import statement
from tests.comparing import assert_matches_sql, collect_by_key, collect_rows
from tests.llm.corpora import make_documents_df, random_text


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_and_occurrences_match_brute_force(seed):
    rng = Random(seed)
    templates = [
        "".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(5)
    ] + ["abc", "abc", "ab"]
    text = "".join(rng.choices("aabbcd", k=80))
    automaton = SuffixAutomaton([template.encode() for template in templates])
    for end, (length, state) in enumerate(
        zip(*automaton.matching_statistics(text.encode()), strict=True), 1
    ):
        match = next(
            text[start:end]
            for start in range(end + 1)
            if any(text[start:end] in template for template in templates)
        )
        ends = {
            (i, j)
            for i, template in enumerate(templates)
            for j in range(1, len(template) + 1)
            if template[:j].endswith(match)
        }
        assert length == len(match) and sorted(automaton.occurrences(state)) == sorted(
            ends
        )


def test_named_licences_match_reference_sql(spark, corpus, corpus_sql):
    scan_df = queries.licence_scan(spark, corpus)
    assert_matches_sql(
        scan_df.drop("labels", "score"), corpus_sql, statement("named_licences")
    )
    for row in collect_rows(scan_df):
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (row["n_base"] > 0) <= row["score"] <= 1


def test_detects_commented_out_notices_in_long_text(spark):
    filler = random_text(Random(0), 20_000)
    texts = [
        f"{filler}\n# {notice.text.upper().replace(' ', chr(10) + '# ')}\n{filler}"
        for notice in NOTICE_TEMPLATES
    ]
    actual = collect_by_key(
        scan_licences(make_documents_df(spark, enumerate(texts))), "doc_id", "notices"
    )
    for doc_id, notice in enumerate(NOTICE_TEMPLATES):
        (match,) = actual[doc_id]
        assert (match["label"], match["first_word"], match["coverage"]) == (
            notice.label,
            20_000,
            1,
        )


def test_chains_matches_across_small_gaps_in_template_order(spark):
    head, tail = "a b c d", "f g h i j"
    texts = [
        f"{head} other words {tail}",
        f"{tail} {head}",
        f"{head} {'x ' * 21} {tail}",
        "a b",
        "c d e",
    ]
    scan_df = scan_licences(
        make_documents_df(spark, enumerate(texts)),
        [],
        [Template("own", f"{head} e {tail}")],
    )
    spans = {
        doc_id: [
            [tuple(span.values()) for span in notice["template_spans"]]
            for notice in notices
        ]
        for doc_id, notices in collect_by_key(scan_df, "doc_id", "notices").items()
    }
    assert spans == {
        0: [[(0, 4), (5, 10)]],
        1: [[(5, 10)], [(0, 4)]],
        2: [[(0, 4)], [(5, 10)]],
        3: [],
        4: [],
    }


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    documents_df = make_documents_df(
        spark,
        [
            (1, "MIT License"),
            (1, "MIT License"),
            (None, "mit"),
            (2, "license"),
            (3, None),
        ],
    )
    actual = [
        (row["doc_id"], row["n_words"], len(row["names"]))
        for row in collect_rows(scan_licences(documents_df))
    ]
    assert actual == [(1, 2, 1), (1, 2, 1), (None, 1, 0), (2, 1, 0), (3, 0, 0)]
    assert scan_licences(documents_df.filter("doc_id = 3")).first().notices == []
    assert scan_licences(documents_df.limit(0)).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licences(make_documents_df(spark, []), notices=[Template("blank", "...")])
