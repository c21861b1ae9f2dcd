"""Machine learning alternatives to the rule-based change labels and the provider's cloud mask."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions.expressions import (
    array_literal,
    derive_columns,
    literal,
    to_aliased_columns,
    is_in,
)
from hexleaf.functions.numbers import settled
from hexleaf.functions.spectral import CLEAR_CLASSES, CLOUD_CLASSES, is_observed
from hexleaf.operators.blocks import (
    align_bands,
    band_values_sql,
    explode_pixel_positions,
)
from hexleaf.operators.calibration import with_reviewed_labels
from hexleaf.operators.change import LABELS, LABEL_INPUT_COLUMNS
from hexleaf.operators.joins import LookupTable
from hexleaf.scratch import checkpoint_dataframe

_ROWS_PER_TRAINING_TASK = 200_000
_REFLECTANCE_BANDS = ("green", "red", "nir")
_BINS_PER_LOG_UNIT = 8
_CLOUD_CONDITION = is_in("scl", CLOUD_CLASSES)


def build_change_examples(
    changes: DataFrame, checks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cell's features, reviewed label (if any) and subset. Every fifth cell is held out for testing."""
    feature_cols = _change_feature_columns(settings)
    cells = changes.selectExpr(
        "cell_idx",
        "label AS rule_label",
        *(f"coalesce({settled(column)}, 0) AS {column}" for column in feature_cols),
    )
    return with_reviewed_labels(cells, checks, "left").selectExpr(
        "cell_idx",
        "rule_label",
        "reviewed_label",
        """CASE WHEN reviewed_label IS NULL THEN 'unlabelled'
                WHEN cell_idx % 5 = 0 THEN 'test' ELSE 'train' END AS subset""",
        *feature_cols,
    )


def fit_change_model(
    examples: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> PipelineModel | None:
    """Fit a random forest on the training set, or return None if it is empty. Trees suit threshold-based labels."""
    train_df = derive_columns(
        examples.filter("subset = 'train'"),
        label=f"array_position({array_literal(LABELS)}, reviewed_label) - 1",
    )
    row_count = train_df.count()
    if not row_count:
        return None
    assembler = VectorAssembler(
        inputCols=_change_feature_columns(settings), outputCol="features"
    )
    forest = RandomForestClassifier(
        numTrees=24,
        maxDepth=5,
        maxBins=128,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.7",
        seed=1,
    )
    prepared_df = _repartition_deterministically(
        train_df, row_count, "cell_idx"
    ).withMetadata("label", {"ml_attr": {"type": "nominal", "vals": list(LABELS)}})
    return PipelineModel([assembler, forest.fit(assembler.transform(prepared_df))])


def predict_changes(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict each cell's most likely label and its probability. Both are null if `model` is None."""
    passthrough_cols = ["cell_idx", "rule_label", "reviewed_label", "subset"]
    if model is None:
        return examples.selectExpr(
            *passthrough_cols,
            "string(NULL) AS predicted_label",
            "double(NULL) AS confidence",
        )
    scored = model.transform(examples).withColumn(
        "shares", vector_to_array("probability")
    )
    return scored.selectExpr(
        *passthrough_cols,
        f"{array_literal(LABELS)}[int(prediction)] AS predicted_label",
        "least(1D, array_max(shares)) AS confidence",
    )


def get_classified_pixels(scenes: LookupTable, blocks: DataFrame) -> DataFrame:
    """Return the pixels of the given scenes that have all three reflectance values and an SCL class."""
    positions = explode_pixel_positions(
        align_bands(scenes.restrict(blocks, "scene_id"))
    )
    return positions.selectExpr("scene_id", *band_values_sql()).filter(is_observed())


def fit_cloud_rule(pixels: DataFrame) -> str:
    """Fit a logistic regression on log green, red and nir, and return it as a SQL predicate that detects cloud.

    Training uses a histogram of all pixels with about 90 bins per band, so the pixels are scanned only once and the
    cost of the fit is independent of their number. Class weights are balanced, however rare cloud is.
    """
    bin_exprs = {
        band: f"floor(ln({band}) * {_BINS_PER_LOG_UNIT})" for band in _REFLECTANCE_BANDS
    }
    histogram = checkpoint_dataframe(
        pixels.groupBy(
            *to_aliased_columns(label=f"int({_CLOUD_CONDITION})", **bin_exprs)
        ).count()
    )
    n_bins, n_cloud, n_non_cloud = histogram.selectExpr(
        "count(*)", "sum(count * label)", "sum(count * (1 - label))"
    ).first()
    if not n_cloud or not n_non_cloud:
        return "true" if n_cloud else "false"
    weighted = derive_columns(
        histogram,
        weight=f"count / if(label = 1, {n_cloud}, {n_non_cloud})",
        **{
            band: f"({band} + 0.5D) / {_BINS_PER_LOG_UNIT}"
            for band in _REFLECTANCE_BANDS
        },
    )
    assembler = VectorAssembler(
        inputCols=list(_REFLECTANCE_BANDS), outputCol="features"
    )
    train_df = assembler.transform(
        _repartition_deterministically(weighted, n_bins, "label", *_REFLECTANCE_BANDS)
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-4
    ).fit(train_df)
    terms = (
        f"{literal(float(coefficient))} * ln({band})"
        for coefficient, band in zip(model.coefficients, _REFLECTANCE_BANDS)
    )
    return f"({' + '.join(terms)} + {literal(model.intercept)} > 0)"


def count_predicted_cloud(pixels: DataFrame, cloud_predicate: str) -> DataFrame:
    """Count provider and predicted cloud pixels per scene. `n_suspect` counts predicted cloud classed as clear."""
    by_scene = derive_columns(pixels, is_predicted=cloud_predicate).groupBy("scene_id")
    return by_scene.agg(
        *to_aliased_columns(
            n_pixels="count(*)",
            n_cloud=f"count_if({_CLOUD_CONDITION})",
            n_predicted="count_if(is_predicted)",
            n_hit=f"count_if(is_predicted AND {_CLOUD_CONDITION})",
            n_suspect=f"count_if(is_predicted AND {is_in('scl', CLEAR_CLASSES)})",
        )
    )


def _change_feature_columns(settings: Settings) -> list[str]:
    yearly_cols = [
        f"{metric}_{year}" for metric in ("summer", "peak") for year in settings.years
    ]
    return [*yearly_cols, *LABEL_INPUT_COLUMNS, "n_neighbours"]


def _repartition_deterministically(
    df: DataFrame, row_count: int, *key_cols: str
) -> DataFrame:
    """Repartition and sort training rows by key, so that the same input always produces the same model."""
    num_partitions = -(-row_count // _ROWS_PER_TRAINING_TASK)
    return checkpoint_dataframe(
        df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )
