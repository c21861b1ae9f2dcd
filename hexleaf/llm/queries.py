"""Predefined queries. Each takes a SparkSession and a directory containing its input tables as `<name>.parquet`:

- documents(doc_id, text, lang, source, n_chars), and labels(doc_id, quality, toxic) with binary labels for a subset
- benchmark(item_id, text), embeddings(vec_id, embedding) and pages(page_id, url, html)
"""

import os

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import DEFAULT_SETTINGS
from hexleaf.llm import (
    archive_reader,
    archive_writer,
    decontamination,
    importance,
    language,
    merkle,
    near_duplicates,
    neighbours,
    packing,
    quality,
    quality_rules,
    sharding,
    surrogates,
    tokens,
    toxicity,
)
from hexleaf.llm.minhash import SimilarityConfig
from hexleaf.scratch import new_scratch_path, stage_as_parquet

SECRET_CONFIG_KEY = "spark.hexleaf.surrogateSecret"
NUM_SHARDS = 8
MIN_QUALITY = 0.3
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
TOKENIZER_FILENAME = "word_bpe_49k.json"
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DEFAULT_SECRET = "hexleaf"
_LABEL_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 <=> 0"
_LANGUAGE_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"

# DuckDB reference query for the expected output of `archive_round_trip`.
ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN 'revisit' ELSE 'response' END AS record_type,
           CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN first_id END AS refers_to
    FROM payloads
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by bytes, tokens and rows, co-locating identical texts."""
    assignments = sharding.assign_shards(read(spark, data_dir, "documents"), NUM_SHARDS)
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and return the text with their count, types and positions."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = surrogates.replace_personal_data(
        docs, get_surrogate_secret(spark), spans="surrogates"
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(surrogates) AS n_surrogates", "surrogates"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One fifth of the IDs are held out of training for evaluation."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, _load_training_labels(spark, data_dir, "toxic")
    )
    return _with_prediction(toxicity.score_toxicity(docs, model), 0.5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 85% of their five-word shingles."""
    clusters = near_duplicates.cluster_near_duplicates(
        read(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )
    return clusters.drop("n_rows")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a 13-gram from a benchmark item, allowing up to two word substitutions."""
    return decontamination.flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and find the ten nearest neighbours, excluding itself, of each whose ID is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.search(
        stage_as_parquet(neighbours.build_index(vectors)),
        vectors.filter("vec_id % 100 = 0"),
        k=10,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions. One third of the IDs are held out."""
    docs = read(spark, data_dir, "documents")
    predictions = language.identify_language(
        docs,
        language.fit_language_model(
            docs.filter(f"NOT ({_LANGUAGE_HOLDOUT_CONDITION})")
        ),
    )
    return predictions.selectExpr(
        "doc_id",
        f"{_LANGUAGE_HOLDOUT_CONDITION} AS held_out",
        "lang_pred",
        "score",
        "rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. One fifth of the IDs are held out of training for evaluation."""
    return predict_quality(read(spark, data_dir, "documents"), data_dir)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return the position of each chunk."""
    return pack_documents(read(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to ZIP packages, read the records back and return each page's metadata."""
    pages = read(spark, data_dir, "pages")
    packages = archive_writer.write_packages(
        pages, new_scratch_path(spark, "archive"), DEFAULT_SETTINGS.as_of
    )
    records = archive_reader.read_records(
        archive_reader.read_indexes(packages)
    ).selectExpr(
        "if(error IS NULL, record_type, raise_error(concat(package, ': ', error))) AS record_type",
        "record_id",
        "original_id",
        f"bigint(headers['{archive_writer.PAGE_ID_HEADER}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    return archive_reader.resolve_revisits(
        stage_as_parquet(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "if(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle manifest with each document's leaf hash, language subroot, corpus root and inclusion proof."""
    return merkle.build_manifest(
        read(spark, data_dir, "documents"), MANIFEST_FIELDS, group_by="lang"
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the 25% selected by importance resampling."""
    resampled = importance.resample(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return resampled.selectExpr(
        "bigint(doc_id) AS doc_id", "n_features", "weight", "score", "rank"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and result under rules calibrated to keep 95% of good documents per language."""
    labels = read(spark, data_dir, "labels").selectExpr("doc_id", "quality AS label")
    rule_results = quality_rules.apply_quality_rules(
        read(spark, data_dir, "documents"), labels, stratum="lang"
    )
    return rule_results.select(
        "doc_id",
        *quality_rules.BASE_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "rejected_by",
    )


def predict_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score `docs` with a model trained on the labelled documents in `data_dir`. `predicted` is 1 for rows to keep."""
    spark = docs.sparkSession
    model = quality.fit_quality_model(
        read(spark, data_dir, "documents"),
        _load_training_labels(spark, data_dir, "quality"),
    )
    return _with_prediction(quality.score_quality(docs, model), MIN_QUALITY)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, returning each chunk with a checksum in place of its token IDs.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    chunks = _tokenize_documents(docs, tokenizer_dir)
    chunks = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack_chunks(chunks, SEQUENCE_LENGTH)


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble the sequences laid out by `pack_documents`, with sequence_id, padded `ids`, doc_ids and lengths."""
    packed = packing.pack_chunks(
        _tokenize_documents(docs, tokenizer_dir), SEQUENCE_LENGTH
    )
    return packing.assemble_sequences(packed, SEQUENCE_LENGTH)


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's `spark.hexleaf.surrogateSecret`. Always set it for real data, since the default is public."""
    return spark.conf.get(SECRET_CONFIG_KEY, _DEFAULT_SECRET)


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    return tokens.tokenize_and_chunk(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read(spark, data_dir, "labels").filter(f"NOT ({_LABEL_HOLDOUT_CONDITION})")
    return labels.selectExpr("doc_id", f"{label_column} AS label")


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.selectExpr(
        "doc_id",
        f"{_LABEL_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )
