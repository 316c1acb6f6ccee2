"""Build Spark ML pipelines from profiles, and convert between fitted pipelines and model bundles."""

from pyspark.ml import Pipeline, PipelineModel

from ledgercast.domain import PERIOD_KEY
from ledgercast.errors import ConfigurationError, MissingInputError
from ledgercast.ml.preprocessing import (
    FeatureCleaner,
    MedianImputer,
    MedianImputerModel,
    Winsorizer,
)
from ledgercast.ml.regression import (
    QuantileBoostingModel,
    QuantileBoostingRegressor,
    settings_to_params,
)
from ledgercast.model.bundle import ModelBundle
from ledgercast.profiles import Profile


def forecast_pipeline(
    profile: Profile, validation_column: str | None = None, clip: bool = False
) -> Pipeline:
    """Build a profile's cleaning, imputation and boosting pipeline, which fits the same trees as the training jobs.

    If ``validation_column`` is given, rows where it is true select the number of rounds before refitting on all rows.
    The jobs winsorize their training datasets but not their scoring input; with ``clip``, the pipeline winsorizes both.
    """
    features = list(profile.features)
    regressor = QuantileBoostingRegressor(
        inputCols=features,
        labelCol=profile.label,
        keyCols=list(PERIOD_KEY),
        levels=list(profile.levels),
        maxIter=(
            profile.validation_rounds
            if validation_column
            else profile.refit_rounds or profile.validation_rounds
        ),
        validationIndicatorCol=validation_column,
        patience=profile.patience,
        **settings_to_params(profile.boosting),
    )
    clip_stages = (
        [Winsorizer(inputCols=list(profile.clipped_features))]
        if clip and profile.clipped_features
        else []
    )
    return Pipeline(
        stages=[
            FeatureCleaner(inputCols=features),
            *clip_stages,
            MedianImputer(inputCols=features),
            regressor,
        ]
    )


def as_pipeline_model(bundle: ModelBundle) -> PipelineModel:
    """Convert a model bundle to a fitted pipeline with identical predictions at every quantile level that has trees."""
    if not bundle.ensembles:
        raise MissingInputError(
            f"the {bundle.profile_name} model of {bundle.snapshot_name} has no trees"
        )
    features = list(bundle.features)
    return PipelineModel(
        [
            FeatureCleaner(inputCols=features),
            MedianImputerModel(inputCols=features, fillValues=list(bundle.fill_values)),
            QuantileBoostingModel(
                bundle.ensembles, inputCols=features, featureNames=features
            ),
        ]
    )


def as_bundle(
    pipeline_model: PipelineModel, profile: Profile, snapshot: str, n_rows: int
) -> ModelBundle:
    """Convert a pipeline fitted on ``n_rows`` rows to a model bundle that the jobs can store, score and explain.

    Bundles support only cleaning, imputation and tree ensembles, so pipelines with any other stage are rejected.
    """
    match [
        stage
        for stage in pipeline_model.stages
        if not isinstance(stage, FeatureCleaner)
    ]:
        case [
            MedianImputerModel() as imputer,
            QuantileBoostingModel() as booster,
        ] if booster.isSet(booster.inputCols):
            medians = dict(
                zip(imputer.getInputCols(), imputer.getOrDefault(imputer.fillValues))
            )
            if medians.keys() >= set(booster.getInputCols()):
                fill_values = {
                    feature: medians[feature] for feature in booster.getInputCols()
                }
                return ModelBundle.trained(
                    profile, snapshot, n_rows, fill_values, booster.ensembles
                )
    raise ConfigurationError(
        "only a pipeline that fills named features and then boosts on them can be stored"
    )
