"""Shared classifier utilities for sampling labelled documents and converting margins to probabilities."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.expressions import to_aliased_columns


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents by `doc_id` hash, with their binary label from labels(doc_id, label).

    Null IDs and labels are ignored. A document with conflicting labels is labelled 1.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        *to_aliased_columns(label="int(max(int(label)) > 0)")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log odds of the positive class, or 0 if `labels` is empty."""
    num_positives = labels.sum()
    return float(np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5)))
