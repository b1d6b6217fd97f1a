from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from kerbside.llm import jobs, quality
from kerbside.llm.text_classifier import train_classifier
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support.compare import as_mapping, as_tuples, as_values

SCORED_SCHEMA = "doc_id long, host string, path string, evidence double"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = jobs.score_documents(docs, labels.filter("doc_id % 4 > 0")).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    kind = (
        when(col("quality") == 0, "junk")
        .when(col("toxic") == 1, "abusive")
        .otherwise("clean")
        .alias("kind")
    )
    keep_rates = as_mapping(
        scores.groupBy(kind).agg(avg(col("keep").cast("int")).alias("share")),
        "kind",
        "share",
    )
    assert (
        keep_rates["clean"] >= 0.98
        and keep_rates["junk"] == 0
        and keep_rates["abusive"] < 0.5
    )


def test_site_priors_shift_borderline_scores_with_shrinkage_for_sparse_sites(
    spark, as_if_huge
):
    site_rates = {
        ("good", "a"): 0.9,
        ("good", "spam"): 0.2,
        ("good", "b"): 0.9,
        ("bad", "a"): 0.1,
        ("bad", "b"): 0.1,
    }
    rng = Random(2)
    rows = [
        (0, *site, float(rng.random() < rate))
        for site, rate in site_rates.items()
        for _ in range(200)
    ]
    rows += [(0, "sparse", "a", 0.0), (9, "bad", "a", 0.9999)]
    borderline_doc_sites = [
        ("good", "a"),
        ("good", "spam"),
        ("bad", "a"),
        ("sparse", "a"),
        ("bad", "new"),
    ]
    borderline_doc_sites += [(None, "a"), ("bad", None)]
    rows += [
        (doc_id, *site, 0.5) for doc_id, site in enumerate(borderline_doc_sites, 1)
    ]
    pooled_df = quality.pool_evidence(table(spark, SCORED_SCHEMA, rows))
    assert pooled_df.count() == len(rows)
    posterior = as_mapping(pooled_df.filter("doc_id > 0"), "doc_id", "posterior")
    assert posterior[1] > 0.85 and posterior[2] < 0.35 and posterior[3] < 0.2
    assert posterior[3] < posterior[4] < 0.5
    assert posterior[5] == pytest.approx(posterior[7]) and posterior[5] < 0.2
    assert posterior[6] == pytest.approx(0.5)
    assert posterior[9] > 0.99


def test_posterior_stays_close_to_evidence_for_homogeneous_sites(spark):
    rng = Random(3)
    rows = [
        (n, f"host{n % 40}", f"path{n % 3}", rng.choice([0.1, 0.6, 0.9]))
        for n in range(1200)
    ]
    max_shift_df = quality.pool_evidence(table(spark, SCORED_SCHEMA, rows)).agg(
        F.max(F.abs(col("posterior") - col("evidence")))
    )
    assert max_shift_df.first()[0] < 0.05


def test_edge_case_rows_are_scored_and_filtering_preserves_schema(spark):
    # Low-quality documents are synthetic: prose with symbols before every space.
    rows = [
        (
            n,
            generate_text(60, n).replace(" ", "$$$ " if n % 4 == 0 else " "),
            "en",
            "web",
        )
        for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0), None) for n in range(60)] + [
        (None, 0, 1),
        (61, None, None),
        (1, 1, None),
    ]
    rows += [
        (100, None, None, None),
        (101, " \n", "en", None),
        (102, generate_text(60, 5), None, "web"),
        rows[1],
    ]
    rows += [
        (None, generate_text(60, 6), "en", "web"),
        (103, "junk$$$ " * 200_000, "en", "web"),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    scores = jobs.score_documents(docs, table(spark, LABELS_SCHEMA, labels))
    assert scores.filter("posterior BETWEEN 0 AND 1").count() == len(rows)
    filtered_df = quality.drop_rejected(docs, scores)
    assert filtered_df.dtypes == docs.dtypes
    assert as_values(filtered_df, "doc_id") == sorted(
        [n for n in range(80) if n % 4] + [1, 102]
    )


def test_without_labels_only_blank_texts_are_rejected(spark):
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(1, "some words", "en", "web"), (2, "", "en", "web")]
    )
    assert as_mapping(
        jobs.score_documents(docs, table(spark, LABELS_SCHEMA, [])), "doc_id", "keep"
    ) == {1: True, 2: False}


def test_empty_input_returns_no_scores(spark):
    assert (
        jobs.score_documents(
            table(spark, DOCUMENTS_SCHEMA, []), table(spark, LABELS_SCHEMA, [(1, 0, 0)])
        ).count()
        == 0
    )


def test_marker_is_detected_regardless_of_position(spark):
    rows = [
        (n, generate_text(50, n) + " grr" * (n % 3 == 0), "en", "web")
        for n in range(120)
    ]
    labels = table(spark, LABELS_SCHEMA, [(n, 1, int(n % 3 == 0)) for n in range(120)])
    classifier = train_classifier(
        table(spark, DOCUMENTS_SCHEMA, rows),
        labels,
        [col("toxic") == 1],
        max_examples=100,
    )
    assert list(classifier.markers) == [b"grr"]
    clean_score, toxic_score = classifier.predict(
        [generate_text(50, 500).encode(), f"{generate_text(50, 500)} GRR".encode()]
    )
    assert toxic_score < 0.5 < clean_score


def test_rare_words_are_matched_by_shared_stem(spark):
    # The toxic words are synthetic, and each appears in only one document.
    rows = [
        (n, generate_text(50, n) + f" grump{n}a grump{n}b" * (n % 3 == 0), "en", "web")
        for n in range(120)
    ]
    labels = table(spark, LABELS_SCHEMA, [(n, 1, int(n % 3 == 0)) for n in range(120)])
    classifier = train_classifier(
        table(spark, DOCUMENTS_SCHEMA, rows), labels, [col("toxic") == 1]
    )
    assert list(classifier.markers) == [b"grump*"]
    suffixes = ["Grumpish grumpery", "grumble grumbled", "ungrumpish", ""]
    toxic_score, *clean_scores = classifier.predict(
        [f"{generate_text(50, 500)} {suffix}".encode() for suffix in suffixes]
    )
    assert toxic_score < 0.5 < min(clean_scores)


def test_label_noise_does_not_reject_clean_documents(spark):
    rows = [(n, generate_text(20 + n % 90, n), "en", "web") for n in range(200)]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, 1, int(Random(-n - 999).random() < 0.15)) for n in range(200)],
    )
    classifier = train_classifier(
        table(spark, DOCUMENTS_SCHEMA, rows), labels, [col("toxic") == 1]
    )
    assert (
        classifier.predict(
            [generate_text(20 + n % 90, n).encode() for n in range(1000, 1500)]
        ).min()
        > 0.5
    )


def test_parse_url_site_extracts_host_and_first_directory(spark):
    urls = [
        "https://WWW.Example.org/news/1.html?a=b",
        "http://example.org/about",
        "no url",
        None,
    ]
    host, path = quality.parse_url_site("url")
    sites = table(spark, "url string", [(url,) for url in urls]).select(
        host.alias("host"), path.alias("path")
    )
    assert as_tuples(sites) == [
        ("example.org", ""),
        ("example.org", "news"),
        (None, None),
        (None, None),
    ]
