"""Tests for the built-in corpus jobs and pipeline, run against the sample tables."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from siltworks.llm import jobs, jobs_sql
from siltworks.runtime import materialize, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_tokenization import WORD_ENDS, library, library_ids
from tests.support import assert_matches_sql, assert_rows_equal, query, collect_rows

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir):
    return query(small_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")[1]


def compute_token_digests(text):
    token_ids = library_ids(text)
    hash_inputs = " ".join(map(str, token_ids)), library(WORD_ENDS).decode(
        token_ids, skip_special_tokens=False
    )
    return len(token_ids), *(
        hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
    )


@pytest.mark.parametrize(
    ("job", "label", "holdout", "least_recall"),
    [
        (jobs.quality_scores, "quality", (3, 1), 0.97),
        (jobs.toxicity_scores, "toxic", (5, 0), 0.9),
    ],
    ids=["quality", "toxicity"],
)
def test_both_classes_meet_minimum_holdout_recall(
    spark, data_root, job, label, holdout, least_recall
):
    data_dir = str(data_root / "sf0.1")
    scored_pdf = job(spark, data_dir).toPandas()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % holdout[0] == holdout[1]
        for doc_id in scored_pdf.doc_id
    ]
    holdout_pdf = scored_pdf[scored_pdf.held_out].merge(
        jobs.read_table(spark, data_dir, "labels").toPandas()
    )
    assert (holdout_pdf.predicted == holdout_pdf[label]).groupby(
        holdout_pdf[label]
    ).mean().min() >= least_recall


def test_detects_most_toxic_documents_with_small_training_set(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labeled_df = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_rows(labeled_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.02


@pytest.mark.parametrize(
    ("job", "fold"),
    [(jobs.quality_scores, "% 3 = 1"), (jobs.toxicity_scores, "% 5 = 0")],
)
def test_holdout_labels_do_not_leak_into_scores(spark, small_dir, tmp_path, job, fold):
    flipped_exprs = (
        f"IF(crc32(string(doc_id)) {fold}, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    labels_df = jobs.read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", *flipped_exprs
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    jobs.read_table(spark, small_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(job(spark, str(tmp_path)), collect_rows(job(spark, small_dir)))


def test_token_digests_and_files_match_reference_tokenizer(spark, small_dir, texts):
    assert_rows_equal(
        jobs.bpe_round_trip(spark, small_dir),
        [(doc_id, *compute_token_digests(text)) for doc_id, text in texts],
    )
    token_ids = [np.array([*library_ids(text), 2], "<u4") for _, text in texts]
    expected = zip(
        dict(texts),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_rows_equal(jobs.arrow_token_files(spark, small_dir), expected)


def test_word_piece_job_counts_every_word(spark, small_dir, texts):
    counts_df = (
        jobs.word_piece_counts(spark, small_dir)
        .where("n_tokens >= n_words")
        .select("doc_id", "n_words")
    )
    assert_rows_equal(
        counts_df, [(doc_id, len(split_words(text))) for doc_id, text in texts]
    )


def test_near_duplicate_clusters_match_brute_force(spark, small_dir, texts):
    assert_rows_equal(
        jobs.near_duplicate_documents(spark, small_dir),
        brute_force_near_duplicates(texts),
    )


@pytest.mark.parametrize(
    ("job", "columns", "sql"),
    [
        (jobs.top_inner_products, ["*"], jobs_sql.TOP_INNER_PRODUCTS),
        (
            jobs.url_verdicts,
            ["page_id", "host", "path", "rule"],
            jobs_sql.URL_RULE_MATCHES,
        ),
    ],
    ids=["top_inner_products", "url_verdicts"],
)
def test_job_matches_reference_sql(spark, small_dir, job, columns, sql):
    result_df = job(spark, small_dir).select(columns)
    assert_matches_sql((result_df.columns, collect_rows(result_df)), small_dir, sql)


def test_pipeline_filters_deduplicates_mixes_and_tokenizes_documents(
    spark, small_dir, texts
):
    def get_predicted_ids(job, label):
        return {
            doc_id
            for (doc_id,) in collect_rows(
                job(spark, small_dir)
                .where(F.col("predicted") == label)
                .select("doc_id")
            )
        }

    filtered_ids = get_predicted_ids(jobs.quality_scores, 1) & get_predicted_ids(
        jobs.toxicity_scores, 0
    )
    deduplicated_ids = {
        doc_id
        for doc_id, _, _, is_kept in brute_force_near_duplicates(
            [row for row in texts if row[0] in filtered_ids]
        )
        if is_kept
    }
    encoded_rows = collect_rows(corpus_pipeline.run(spark, small_dir))
    text_by_id = dict(texts)
    id_counts = Counter(row[0] for row in encoded_rows)
    assert (
        set(id_counts) <= deduplicated_ids < filtered_ids < set(text_by_id)
        and max(id_counts.values()) == 2
    )
    word_counts = [
        sum(len(split_words(text_by_id[doc_id])) for doc_id in doc_ids)
        for doc_ids in (id_counts.elements(), deduplicated_ids)
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.05)
    assert all(
        row[1:4] == compute_token_digests(text_by_id[row[0]])
        and row[-1] == library_ids(text_by_id[row[0]])
        for row in encoded_rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name):
    plain_text = " ".join(generate_words(random.Random(0), 50))
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(
            [plain_text, plain_text, generate_long_text(), *EDGE_CASE_TEXTS]
        )
    ]
    rows += [rows[0], (None, plain_text, "web")]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, source string")
    )
    docs_df, _ = materialize(docs_df.coalesce(1))
    result_df = STAGES[name](spark, docs_df, small_dir)
    result_rows = collect_rows(result_df)
    id_counts = Counter(row[0] for row in result_rows)

    if name == "bpe":
        assert id_counts == Counter(row[0] for row in rows)
    else:
        assert result_df.columns == docs_df.columns and set(result_rows) <= set(
            collect_rows(docs_df)
        )
    if name in ("quality", "toxicity"):
        assert id_counts[0] == 2 * id_counts[1] == 2 * id_counts[None]
    if name == "near_duplicates":
        assert id_counts == Counter({row[0] for row in rows} - {1, None})
    if name == "mix":
        assert (
            id_counts[2]
            and max(id_counts.values()) == 2
            and not {None, 3, 4, 5} & set(id_counts)
        )
    assert_rows_equal(STAGES[name](spark, docs_df.limit(0), small_dir), [])
