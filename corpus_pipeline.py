"""Build tokenized training documents from a raw corpus: filter, deduplicate, mix and encode.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory described in `siltworks.llm.jobs`.
Every stage except the last preserves its input columns, regardless of their names. Null text is treated as an empty
string, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from siltworks.llm import jobs
from siltworks.llm.mixing import mix_sources
from siltworks.llm.near_duplicates import drop_near_duplicates
from siltworks.runtime import materialize
from siltworks.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the corpus labels and drop rows scoring below 0.5. Duplicates score the same."""
    return jobs.fit_quality_classifier(spark, sf_dir).keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the corpus labels and drop rows scoring 0.5 or more. Duplicates score the same."""
    return jobs.fit_toxicity_classifier(spark, sf_dir).keep_clean(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Documents with no words are kept; rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents in schedule order, dropping those with no words or a null ID.

    A null source is treated as its own source. Rows that share an ID count once towards the source's target and are
    sampled together.
    """
    return mix_sources(docs, jobs.MIX_RECIPE).arrange(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with SHA-256 digests of the IDs and of the decoded text."""
    encoded_df = jobs.with_token_digests(docs)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "token_ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mix", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result in shared scratch storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )


if __name__ == "__main__":
    main()
