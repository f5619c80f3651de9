"""End-to-end tests for the five-stage pipeline, using synthetic low-quality and duplicate documents."""

import collections

import corpus_pipeline
from tests.llm.corpus import SCHEMA, generate_text
from tests.samples import make_df, write_rows
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = f"{SCHEMA}, n_chars bigint"


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    texts = {doc_id: generate_text(100, doc_id) for doc_id in range(40)}
    texts |= {
        40: None,
        41: generate_text(100, 41).replace(" ", "### "),
        42: texts[3],
        43: texts[4].replace(" ", "  "),
    }
    texts |= {
        44: f"{generate_text(100, 44)}\n{generate_text(60, 5)}",
        45: generate_text(60, 6),
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], text and len(text))
        for doc_id, text in texts.items()
    ]
    write_rows(tmp_path / "documents.parquet", [*rows, rows[0]], DOCUMENT_SCHEMA)
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path / "stages")
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == make_df(spark, [], DOCUMENT_SCHEMA).dtypes for df in stage_dfs
    )
    filtered, deduplicated, repeats_removed, mixed = (df.collect() for df in stage_dfs)
    assert sorted(row.doc_id for row in filtered) == [0, *range(40), 42, 43, 44, 45]
    assert sorted(row.doc_id for row in deduplicated) == [*range(40), 44, 45]
    assert_same_rows(
        list(map(tuple, repeats_removed)),
        [
            *rows[:40],
            (44, generate_text(100, 44), "en", "a", len(generate_text(100, 44))),
        ],
    )
    assert set(mixed) <= set(repeats_removed) and collections.Counter(
        row.source for row in mixed
    ) == {"a": 42, "b": 19}
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(row.n_tokens == len(row.token_ids) > 100 for row in encoded)


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    write_rows(
        tmp_path / "documents.parquet",
        [(1, "short", None, None, None)],
        DOCUMENT_SCHEMA,
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
