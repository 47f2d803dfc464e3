import random

import pytest
from pyspark.sql import functions as F

from feederlake.llm import classifier, jobs, quality
from tests.llm.support import (
    assert_extras_pass_through,
    make_documents,
    edge_case_rows,
    random_text,
)


def test_predictions_match_held_out_labels(spark, data_root):
    docs, labels = (
        jobs.read_table(spark, data_root / "sf0.1", t) for t in ("documents", "labels")
    )
    predictions = jobs.with_quality(docs, labels.filter("doc_id % 4 != 0"))
    held_out = predictions.join(
        labels.filter("doc_id % 4 = 0").toDF("doc_id", "good", "toxic"), "doc_id"
    )
    rates = (
        held_out.groupBy("good", "toxic")
        .agg(F.avg(F.col("keep").cast("int")))
        .collect()
    )
    keep_rates = {(good, toxic): rate for good, toxic, rate in rates}
    assert (
        keep_rates[1, 0] > 0.98 and keep_rates[0, 0] < 0.02 and keep_rates[1, 1] < 0.1
    )


def test_flags_unseen_inflections_of_toxic_stem_in_each_language(spark):
    # The toxic words are synthetic, and each inflected form occurs only once.
    stems = {"de": "grolz", "fr": "fréch"}
    suffixes = "a en ion ung est ik om ux".split()
    toxic_words = [
        (lang, stem + suffix) for suffix in suffixes for lang, stem in stems.items()
    ]
    appended_words = [
        *toxic_words,
        *((("de", "fr")[n % 2], random_text(-n, 1)) for n in range(1, 100)),
    ]
    rows = [
        (n, f"{random_text(n, 60)} {word}", "site", lang)
        for n, (lang, word) in enumerate(appended_words)
    ]
    docs = make_documents(spark, rows).select("doc_id", "text", "lang")
    labels = docs.filter("doc_id BETWEEN 4 AND 90").selectExpr(
        "doc_id", "doc_id < 16 AS toxic"
    )
    held_out = docs.join(labels, "doc_id", "anti")
    scored = classifier.predict_defect_probabilities(
        held_out, classifier.train_defect_models(docs, labels)
    ).collect()
    flagged = sorted(
        (row.doc_id, row.lang) for row in scored if row.toxic_probability > 0.5
    )
    assert flagged == [(0, "de"), (1, "fr"), (2, "de"), (3, "fr")]


def test_site_pooling_weights_by_sample_size_and_reduces_error(spark):
    rng, rows = random.Random(6), []

    def add_documents(host: str, path: int, good_rate: float, count: int) -> None:
        for _ in range(count):
            is_good = rng.random() < good_rate
            evidence = 0.8 if is_good == (rng.random() < 0.8) else 0.2
            rows.append((len(rows), host, path, rng.choice([evidence, 0.5]), is_good))

    for host in range(40):
        for path in range(3):
            add_documents(f"host{host}", path, (0.1, 0.7)[host % 2] + 0.1 * path, 30)
    for host, count in (("large", 300), ("tiny", 2), ("lone", 1)):
        rows += [(len(rows) + n, host, 0, 0.4, False) for n in range(count)]
    rows.append((len(rows), "large", 1, 0.5, False))

    evidence_df = spark.createDataFrame(
        rows, "doc long, host string, path int, evidence double, good boolean"
    )
    pooled = quality.pool_by_site(evidence_df, base_rate=0.5).collect()
    by_site = {(row.host, row.path): row for row in pooled}
    global_mean = sum(row.evidence for row in pooled) / len(pooled)
    assert by_site["large", 0].path_quality == pytest.approx(0.4, abs=0.01)
    assert (
        by_site["large", 0].host_quality < by_site["tiny", 0].host_quality < global_mean
    )
    assert by_site["lone", 0].prior == pytest.approx(global_mean)
    assert by_site["large", 1].quality < 0.45

    def sum_squared_error(column: str) -> float:
        return sum((row[column] - row.good) ** 2 for row in pooled)

    assert sum_squared_error("quality") < 0.92 * sum_squared_error("evidence")


def test_handles_edge_case_rows_and_labels(spark):
    clean_rows = [
        (n, random_text(n, 30 + 5 * n) + ".", f"site{n % 3}", "en") for n in range(40)
    ]
    # Synthetic low-quality documents with deliberately corrupted text.
    corrupted_rows = [
        (n, random_text(n, 50).replace(" ", "### "), f"site{n % 3}")
        for n in range(40, 60)
    ]
    label_rows = [(n, n >= 40, False) for n in range(0, 60, 2)]
    label_rows += [
        (None, True, None),
        (1, None, None),
        (40, False, None),
        (777, True, True),
    ]
    labels = spark.createDataFrame(
        [*label_rows, (9000, True, None)], "doc_id long, junk boolean, rude boolean"
    )
    rows = [*clean_rows, *corrupted_rows, *edge_case_rows()]
    docs = make_documents(spark, rows).selectExpr(
        "*", "'old' AS keep", "'old' AS quality"
    )

    models = classifier.train_defect_models(docs, labels)
    predictions = quality.classify_documents(
        docs, models, F.col("source"), F.col("lang")
    ).collect()
    assert_extras_pass_through(predictions)
    assert len(predictions) == len(rows)
    for row in predictions:
        is_blank = not (row.text or "").strip()
        assert row.keep == (not is_blank and "###" not in row.text)
        assert (row.quality is None) == is_blank and not row.rude_probability


def test_parses_host_and_top_level_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/news/2020/a.html?x=1",
        "http://m.example.org/a",
        "no url",
        None,
    ]
    levels = spark.createDataFrame(zip(urls), "url string").select(
        *quality.parse_url_levels("url")
    )
    assert levels.collect() == [
        ("example.org", "news"),
        ("m.example.org", ""),
        *[(None, None)] * 2,
    ]
