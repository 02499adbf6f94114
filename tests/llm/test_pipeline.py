import pytest

import corpus_pipeline
from pennyloom.llm.queries import read_table
from pennyloom.sources.scratch import materialize
from tests.comparing import collect_by_key, collect_rows
from tests.llm.corpora import make_documents_df, split_words
from tests.llm.test_packing import assert_packs_exactly
from tests.llm.test_simhash import reference_clusters, reference_simhash
from tests.llm.test_substrings import reference_deduplicate_substrings


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus, corpus_texts, library_ids, tmp_path
):
    *stage_dfs, packed_df = map(
        spark.read.parquet,
        corpus_pipeline.run_stages(spark, corpus, str(tmp_path)).values(),
    )
    pieces = collect_rows(packed_df)
    assert all(
        df.dtypes == read_table(spark, corpus, "documents").dtypes for df in stage_dfs
    )
    non_toxic, deduplicated, trimmed = (
        collect_by_key(df, "doc_id", "text") for df in stage_dfs
    )

    labels = collect_by_key(
        read_table(spark, corpus, "labels").dropna(subset="toxic"), "doc_id", "toxic"
    )
    assert non_toxic.items() <= corpus_texts.items()
    assert sum(
        (doc_id in non_toxic) == bool(toxic) for doc_id, toxic in labels.items()
    ) < 0.05 * len(labels)

    clusters = reference_clusters(
        {doc_id: reference_simhash(text) for doc_id, text in non_toxic.items()}, 4
    )
    assert (
        deduplicated
        == {doc_id: non_toxic[doc_id] for doc_id in clusters.values()}
        != non_toxic
    )

    assert {
        doc_id: split_words(text) for doc_id, text in trimmed.items()
    } == reference_deduplicate_substrings(deduplicated, 13) and trimmed != deduplicated
    assert stage_dfs[-1].filter("NOT n_chars <=> length(text)").isEmpty()

    assert_packs_exactly(
        pieces,
        {doc_id: [*library_ids(text), 0] for doc_id, text in trimmed.items()},
        1024,
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    def successful_stage(spark, docs, sf_dir):
        return materialize(docs.filter("doc_id < 5"), "working-files")

    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id != 3, 'made to fail') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", successful_stage), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="made to fail"):
        corpus_pipeline.run_stages(spark, corpus, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", successful_stage)],
    )
    corpus_pipeline.main([corpus, str(tmp_path)])
    assert [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["first", "5"],
        ["second", "5"],
    ]
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run_stages(spark, f"{corpus}-other", str(tmp_path))


@pytest.mark.parametrize(
    ("rows", "packed"),
    [
        ([], {}),
        (
            [(1, "hi"), (1, "hi"), (None, "no id"), (2, None), (3, "")],
            {1: 2, 2: 1, None: 3},
        ),
    ],
    ids=["no documents", "odd rows and extra columns"],
)
def test_all_stages_handle_edge_case_input(spark, corpus, rows, packed):
    df = make_documents_df(spark, rows)
    input_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, corpus), name)
    assert collect_by_key(df, "doc_id", "doc_tokens") == packed
