"""Predefined jobs over a corpus directory, each taking `(spark, data_dir)`.

The directory contains `documents.parquet` (doc_id, text, source), `labels.parquet` (doc_id, quality, toxic),
`embeddings.parquet` (vec_id, embedding) and `pages.parquet` (page_id, url). Vocabularies are read from
`tokenizer_dir`, which defaults to the environment variable TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.llm import token_files
from siltworks.llm.bpe_automaton import BpeCodec
from siltworks.llm.embedding_duplicates import find_similar_embeddings
from siltworks.llm.mixing import Recipe, mix_sources, repeating_weights
from siltworks.llm.near_duplicates import find_near_duplicates
from siltworks.llm.quality import QualityClassifier
from siltworks.llm.token_counts import count_tokens, read_word_pieces
from siltworks.llm.tokenizer import vocabulary_path
from siltworks.llm.toxicity import ToxicityClassifier
from siltworks.llm.training import in_fold
from siltworks.llm.url_filter import classify_urls
from siltworks.llm.url_rules import ALLOW, BLOCK, Rule
from siltworks.llm.vector_search import ApproximationFile, quantize
from siltworks.runtime import scratch_folder

# Holdout split for each classifier: (number of folds, fold excluded from training).
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)
BPE_VOCABULARY = "word_bpe_49k.json"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKEN_FILE_LAYOUT = token_files.TokenFileLayout(end_id=2)
MIX_RECIPE = Recipe(repeating_weights(5, 2, 1), budget=1.5, max_epochs=2)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *QUALITY_HOLDOUT)
    )
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), train_labels)


def fit_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *TOXICITY_HOLDOUT)
    )
    return ToxicityClassifier.fit(
        read_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is in the holdout set."""
    scored_df = fit_quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id",
        in_fold("doc_id", *QUALITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is in the holdout set."""
    scored_df = fit_toxicity_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id",
        in_fold("doc_id", *TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, its near-duplicate cluster and whether deduplication keeps it."""
    return find_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def arrow_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a scratch directory, read them back and return each document's position and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    vocab_path = vocabulary_path(BPE_VOCABULARY, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        vocab_path,
        output_dir,
        TOKEN_FILE_LAYOUT,
    )
    tokens_df = token_files.read_documents(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def source_mix(
    spark: SparkSession, data_dir: str, recipe: Recipe = MIX_RECIPE
) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    return mix_sources(read_table(spark, data_dir, "documents"), recipe).usage()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = with_token_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add `token_ids`, `n_tokens` and SHA-256 digests for comparing tokenizations."""
    round_trip_df = BpeCodec(
        docs.sparkSession, vocabulary_path(BPE_VOCABULARY, tokenizer_dir)
    ).round_trip(docs)
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return round_trip_df.withColumns(summary_columns).drop("decoded")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a classifier trained on the rule-labelled pages."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    word_pieces = read_word_pieces(
        vocabulary_path(WORD_PIECE_VOCABULARY, tokenizer_dir)
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), word_pieces)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return each query vector's top `k` neighbours by inner product, excluding itself.

    Queries are the vectors whose id is a multiple of `query_every`. Components are quantized in steps of 1/256.
    """
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"), 256)
    )
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return (
        ApproximationFile.build(vectors)
        .search(queries, k, skip_own_id=True)
        .withColumnRenamed("id", "vec_id")
    )
