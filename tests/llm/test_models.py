"""Tests that saving and loading a classifier preserves its predictions exactly."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from hexleaf.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from hexleaf.llm.language import LanguageModel
from hexleaf.llm.models import load_model, save_model
from hexleaf.llm.toxicity import FactorizationMachine, hash_terms
from tests.llm.corpus import generate_text

RNG = np.random.default_rng(0)
TEXTS = pa.array(["", generate_text(1, 5), generate_text(2, 50)])
TERMS = np.unique(hash_terms(TEXTS)[0])[:20]
MATRIX = RNG.random((200, 3))
EMBEDDINGS = RNG.normal(size=(2**17, 2)).astype(np.float32)


@pytest.mark.parametrize(
    ("model", "inputs"),
    [
        (
            fit_boosted_trees(
                MATRIX, (MATRIX[:, 0] > 0.5).astype(int), BoostingParams(trees=3)
            ),
            MATRIX,
        ),
        (
            FactorizationMachine(
                TERMS, np.array([0.3]), RNG.normal(size=20), RNG.normal(size=(20, 2))
            ),
            TEXTS,
        ),
        (
            LanguageModel(
                ("aa", "ñb"),
                EMBEDDINGS,
                np.eye(2),
                EMBEDDINGS[:, 0] > 0,
                0.5,
                4.0,
                0.52,
                0.4,
            ),
            TEXTS,
        ),
        (LanguageModel((), EMBEDDINGS, np.empty((2, 0)), EMBEDDINGS[:, 0] > 0), TEXTS),
    ],
)
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, model, inputs):
    save_model(spark, model, f"{tmp_path}/model")
    np.testing.assert_equal(
        load_model(spark, type(model), f"{tmp_path}/model").predict(inputs),
        model.predict(inputs),
    )


def test_save_rejects_existing_path_and_load_rejects_wrong_model_type(spark, tmp_path):
    model = TreeEnsemble(0.0, np.zeros((1, 1), int), np.zeros((1, 1)), np.zeros((1, 2)))
    save_model(spark, model, f"{tmp_path}/model")
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, model, f"{tmp_path}/model")
    with pytest.raises(ValueError, match="does not hold a LanguageModel"):
        load_model(spark, LanguageModel, f"{tmp_path}/model")
