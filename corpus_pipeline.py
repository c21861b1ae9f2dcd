"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes (spark, docs, data_dir), where `data_dir` contains the labelled documents and the benchmark. Every
stage except the last preserves the input columns. Filters match on doc_id, so rows with a null doc_id pass through.
Null text is treated as empty, and an empty input produces an empty packing result.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexleaf.llm import decontamination, near_duplicates, queries, surrogates
from hexleaf.llm.groups import exclude_doc_ids
from hexleaf.scratch import stage_as_parquet, staging
from hexleaf.session import build_session
from hexleaf.sources.tables import Table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Duplicate rows are kept or dropped together."""
    rejected_ids = (
        queries.predict_quality(docs, data_dir).filter("predicted = 0").select("doc_id")
    )
    return exclude_doc_ids(docs, stage_as_parquet(rejected_ids))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents linked by 80% five-word shingle similarity, keeping the lowest-id row per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows are kept or dropped together."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, data_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace personal data with surrogates, keeping all rows and recomputing `n_chars` if present."""
    pseudonymized_df = surrogates.replace_personal_data(
        docs, queries.get_surrogate_secret(spark)
    )
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row and return the positions of its chunks within packed 4,096-token sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each stage's output as Parquet."""
    docs = queries.read(spark, data_dir, "documents")
    *cleaning_stages, (_, pack_fn) = STAGES
    with staging(spark) as materialize:
        for _, stage_fn in cleaning_stages:
            docs = materialize(stage_fn(spark, docs, data_dir))
        return stage_as_parquet(pack_fn(spark, docs, data_dir))


def build(spark: SparkSession, data_dir: str, folder: str) -> dict[str, DataFrame]:
    """Write each cleaning stage's output and the padded token ids (`sequences`) to `folder`, and return them by name.

    Tables are written atomically and existing ones are skipped, so an interrupted build resumes where it stopped.
    Use a different folder for different inputs. The session must configure its own surrogate secret.
    """
    if not spark.conf.get(queries.SECRET_CONFIG_KEY, None):
        raise ValueError(
            f"set {queries.SECRET_CONFIG_KEY}; with the public default, anyone can test guesses"
        )
    docs = queries.read(spark, data_dir, "documents")
    outputs = {}
    for name, stage_fn in [*STAGES[:-1], ("sequences", _build_training_sequences)]:
        table = Table(spark, f"{folder}/{name}")
        docs = outputs[name] = (
            table.read()
            if table.exists()
            else table.replace(stage_fn(spark, docs, data_dir))
        )
    return outputs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences. Run it again to resume."
    )
    parser.add_argument(
        "inputs",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    for name, df in build(build_session(), args.inputs, args.output).items():
        print(f"{name}: {df.count():,} rows")


def _build_training_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    return queries.build_training_sequences(docs)


if __name__ == "__main__":
    main()
