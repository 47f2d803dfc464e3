from collections import Counter

import pytest

import corpus_pipeline
from feederlake.llm import jobs
from feederlake.storage.scratch import materialize
from tests.llm.support import make_documents, edge_case_rows, random_text, split_words

TABLES = {
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


def write_corpus(spark, data_dir, rows, **tables) -> str:
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    for name, schema in TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("no-corpus"), [])


def test_each_stage_drops_expected_documents(spark, tmp_path):
    benchmark_item = random_text("item", 20)
    boilerplate = random_text("banner", 15)
    texts = {n: random_text(n, 40 + 30 * n) for n in range(30)}
    # Synthetic low-quality documents with deliberately corrupted text.
    texts |= {n: random_text(n, 50).replace(" ", "### ") for n in range(30, 40)}
    texts |= {n: f"{boilerplate}\n{random_text(n, 60)}" for n in (40, 41)}
    texts |= {
        42: texts[3],
        43: texts[29].replace("ka", "Ka", 3),
        44: f"{random_text(44, 60)} {benchmark_item}",
    }
    rows = [
        (n, text, f"site{n % 4}", "en") for n, text in texts.items()
    ] + edge_case_rows()
    labels = [(n, int(n < 30), 0) for n in range(0, 40, 2)]
    data_dir = write_corpus(
        spark, tmp_path, rows, labels=labels, benchmark=[(1, benchmark_item)]
    )

    docs = jobs.read_table(spark, data_dir, "documents")
    expected_ids = Counter(row[0] for row in rows)
    dropped_per_stage = [
        [*range(30, 40), 9000, 9001, 9002, None],
        [42],
        [43, 9010, 9011],
        [44],
    ]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_per_stage, strict=False
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        expected_ids -= Counter(dropped_ids)
        output_rows = docs.collect()
        assert docs.columns == corpus_pipeline.OUTPUT_COLUMNS
        assert Counter(row.doc_id for row in output_rows) == expected_ids
        assert all(row.n_chars == len(row.text) for row in output_rows)
    assert [row.doc_id for row in output_rows if boilerplate in row.text] == [40]

    chunks = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} <= set(expected_ids)
    mixed_words, available_words = (
        sum(len(split_words(row.text)) for row in dataset)
        for dataset in (chunks, output_rows)
    )
    assert mixed_words == pytest.approx(1.5 * available_words, abs=5)


def test_later_stages_keep_null_and_blank_texts(spark, no_corpus):
    docs = make_documents(spark, edge_case_rows())
    for stage in (
        corpus_pipeline.delete_repeated_lines,
        corpus_pipeline.drop_contaminated,
    ):
        assert stage(spark, docs, no_corpus).count() == len(edge_case_rows())


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.lm_scoring,
        jobs.substring_dedup,
        jobs.license_scan,
        jobs.pii_pseudonyms,
        jobs.source_mixing,
        jobs.approximate_neighbours,
    ],
)
def test_empty_input_returns_no_rows(spark, no_corpus, job):
    assert job(spark, no_corpus).collect() == []
