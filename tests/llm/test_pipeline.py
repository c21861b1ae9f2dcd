"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

import zlib

import pytest

import corpus_pipeline
from hexleaf.llm import queries
from hexleaf.scratch import stage_as_parquet
from hexleaf.session import setting
from tests.builders import collect_dicts, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, replace_words


def test_each_stage_affects_only_its_target_documents(spark, larger_data_dir):
    source_docs, labels = (
        queries.read(spark, larger_data_dir, table) for table in ("documents", "labels")
    )
    labelled = source_docs.join(labels, "doc_id")
    good_docs = labelled.filter(
        "quality = 1 AND n_chars > 3000 AND NOT text RLIKE '[0-9]'"
    ).dropDuplicates(["text"])
    (first,), (second,), (third,) = collect_tuples(good_docs, "text")[:30:10]
    (benchmark_text,) = collect_tuples(
        queries.read(spark, larger_data_dir, "benchmark"), "text"
    )[0]
    # The email address and spam text are synthetic test data.
    texts = [
        first,
        "BUY!! NOW!! " * 80,
        first,
        replace_words(first, 20),
        f"{second}\n{benchmark_text}",
        f"{third} jo@example.com",
    ]
    docs = make_documents(spark, texts, (0, first)).selectExpr(
        "bigint(length(text)) AS n_chars", "*"
    )
    expected_ids = {
        "quality": [0, 0, 2, 3, 4, 5],
        "near_duplicates": [0, 4, 5],
        "decontamination": [0, 5],
    }
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_docs, docs = docs, stage_as_parquet(stage(spark, docs, larger_data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert [
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        ] == expected_ids.get(name, [0, 5])
    (_, clean), (_, masked) = collect_tuples(docs, "doc_id", "text")
    assert (
        clean == first
        and masked.startswith(third)
        and masked.endswith(".com")
        and "example" not in masked
    )
    assert set(collect_tuples(pack(spark, docs, larger_data_dir), "doc_id")) == {
        (0,),
        (5,),
    }


def test_every_stage_handles_edge_cases_and_empty_input(spark, data_dir):
    edge_case_docs = make_documents(spark, EDGE_CASE_TEXTS, (3, "x"), (None, "x"))
    for _, stage in corpus_pipeline.STAGES:
        assert (None,) in collect_tuples(
            stage(spark, edge_case_docs, data_dir), "doc_id"
        )
        assert stage(spark, edge_case_docs.limit(0), data_dir).isEmpty()


def test_run_excludes_duplicate_low_quality_and_contaminated_documents(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    docs = queries.read(spark, data_dir, "documents")
    retained = docs.join(packed, "doc_id", "left_semi")
    assert (
        0.6 * docs.count()
        < retained.count()
        == retained.select("text").distinct().count()
        < 0.9 * docs.count()
    )
    assert retained.join(
        queries.quality_scores(spark, data_dir).filter("predicted = 0"), "doc_id"
    ).isEmpty()
    assert retained.join(
        queries.benchmark_contamination(spark, data_dir).filter("contaminated"),
        "doc_id",
    ).isEmpty()
    assert (
        packed.groupBy("doc_id", "doc_tokens")
        .sum("length")
        .filter("`sum(length)` != doc_tokens")
        .isEmpty()
    )


def test_build_resumes_after_failure_and_packs_cleaned_texts(
    spark, data_dir, tmp_path, monkeypatch
):
    calls = []

    def filter_german(spark, docs, data_dir):
        calls.append("german")
        return docs.filter("lang = 'de'")

    def fail_once_then_append_suffix(spark, docs, data_dir):
        suffix_sql = "' signed'" if "signed" in calls else "raise_error('stopped')"
        calls.append("signed")
        return docs.selectExpr("doc_id", f"concat(text, {suffix_sql}) AS text")

    stages = [
        ("german", filter_german),
        ("signed", fail_once_then_append_suffix),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(ValueError, match="public default"):
        corpus_pipeline.build(spark, data_dir, str(tmp_path))
    with setting(
        spark, queries.SECRET_CONFIG_KEY, "a secret that is made up for the test"
    ):
        with pytest.raises(Exception, match="stopped"):
            corpus_pipeline.build(spark, data_dir, str(tmp_path))
        outputs = corpus_pipeline.build(spark, data_dir, str(tmp_path))
    assert calls == ["german", "signed", "signed"] and list(outputs) == [
        "german",
        "signed",
        "sequences",
    ]

    sequences = dict(collect_tuples(outputs["sequences"], "sequence_id", "ids"))
    chunks = collect_dicts(queries.pack_documents(outputs["signed"]))
    assert {len(ids) for ids in sequences.values()} == {4 * 4096} and len(
        chunks
    ) >= outputs["german"].count() > 0
    for chunk in chunks:
        ids = sequences[chunk["sequence_id"]][4 * chunk["offset"] :][
            : 4 * chunk["length"]
        ]
        assert zlib.crc32(ids) == chunk["ids_crc32"]
