"""Queries that evaluate the labelling rules against spot checks, and train classification and clustering models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.files import Folder
from hexleaf.operators import calibration, classifiers, clustering
from hexleaf.operators.joins import LookupTable
from hexleaf.operators.zonal import build_scene_lookup
from hexleaf.plans.views import Views
from hexleaf.scratch import new_scratch_path


def label_confusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the confusion matrix of rule-based change labels against spot-check labels."""
    views = Views(spark, data_dir, settings)
    return calibration.label_confusion(views.changes, views.read("spot_checks"))


def threshold_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each combination of the provisional label thresholds against the spot checks."""
    views = Views(spark, data_dir, settings)
    return calibration.calibrate_thresholds(
        views.changes, views.read("spot_checks"), settings=settings
    )


def change_classifier(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    model_path: str | None = None,
) -> DataFrame:
    """Train a change-type classifier on the spot checks and predict a label for every cell.

    The model is saved to `model_path`, or to the scratch directory by default. An existing model at `model_path` is
    loaded without retraining.
    """
    views = Views(spark, data_dir, settings)
    examples = classifiers.build_change_examples(
        views.changes, views.read("spot_checks"), settings
    )
    if model_path and Folder(spark, model_path).exists():
        model = PipelineModel.load(model_path)
    elif model := classifiers.fit_change_model(examples, settings):
        model.save(model_path or new_scratch_path(spark, "change-model"))
    return classifiers.predict_changes(examples, model)


def season_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group land cells into five clusters by seasonal profile, to separate forest, crops and built-up land."""
    return clustering.cluster_profiles(
        clustering.build_season_profiles(Views(spark, data_dir, settings).points)
    )


def cloud_pixel_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a cloud classifier on base-year reflectances and count the predicted cloud pixels in every scene."""
    views = Views(spark, data_dir, settings)
    scenes = build_scene_lookup(views.manifest)
    scene_splits = scenes.rows.selectExpr(
        "scene_id",
        f"if(year(observed_on) = {settings.base_year}, 'train', 'test') AS subset",
    )
    train_pixels = classifiers.get_classified_pixels(
        LookupTable(scene_splits.filter("subset = 'train'")), views.bronze
    )
    rule = classifiers.fit_cloud_rule(train_pixels)
    counts = classifiers.count_predicted_cloud(
        classifiers.get_classified_pixels(scenes, views.bronze), rule
    )
    return scene_splits.join(counts, "scene_id")
