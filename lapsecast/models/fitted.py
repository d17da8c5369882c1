"""Model fitting, plus scoring and persistence for fitted models."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lapsecast.features.catalogue import FEATURES, LABEL
from lapsecast.models.boosting import boost
from lapsecast.models.ensemble import TREES_FILE, TreeEnsemble
from lapsecast.models.forest import ForestNodes
from lapsecast.models.learners import Learner, RegularizedBoosting, TrainingProfile
from lapsecast.session import checkpoint_frame, parallel_map
from lapsecast.storage.files import HadoopFileSystem

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class FittedModel:
    """A Spark ML pipeline with its ordered input features. Loaded random forests use `forest` for faster scoring."""

    pipeline: PipelineModel
    features: tuple[str, ...]
    forest: ForestNodes | None = field(default=None, compare=False, repr=False)

    def score(self, matrix: DataFrame) -> DataFrame:
        """Add an unrounded dropout `probability` column to `matrix`."""
        if self.forest:
            probability = self.forest.probability(
                matrix.sparkSession, self.classifier.getFeaturesCol()
            )
        else:
            probability = vector_to_array("class_probabilities")[1]
        pipeline = (
            PipelineModel(self.pipeline.stages[:-1]) if self.forest else self.pipeline
        )
        return pipeline.transform(matrix).select(
            *matrix.columns, probability.alias("probability")
        )

    def splits_of(self, feature: str) -> None:
        """Return None: a pipeline's split thresholds are unknown, so any change to a feature may affect the score."""
        return None

    @property
    def classifier(self) -> ClassificationModel:
        """The pipeline's last stage."""
        return self.pipeline.stages[-1]

    @property
    def importances(self) -> dict[str, float]:
        """Normalized feature importances: gain for trees, absolute standardized coefficients for linear models."""
        is_linear = hasattr(type(self.classifier), "coefficients")
        magnitudes = abs(
            (
                self.classifier.coefficients
                if is_linear
                else self.classifier.featureImportances
            ).toArray()
        )
        return dict(zip(self.features, (magnitudes / (magnitudes.sum() or 1)).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the pipeline in Spark's native format, along with the feature list."""
        self.pipeline.write().session(spark).save(f"{path}/pipeline")
        HadoopFileSystem(spark, path).write_json(f"{path}/features.json", self.features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedModel":
        """Load the model that `save` wrote to `path`."""
        features = HadoopFileSystem(spark, path).read_json(f"{path}/features.json")
        pipeline = PipelineModel.read().session(spark).load(f"{path}/pipeline")
        classifier, forest = pipeline.stages[-1], None
        if isinstance(classifier, RandomForestClassificationModel):
            stage_path = (
                f"{path}/pipeline/stages/{len(pipeline.stages) - 1}_{classifier.uid}"
            )
            forest = ForestNodes.read(spark, stage_path, classifier.getMaxDepth())
        return cls(pipeline, tuple(features), forest)


TrainedModel = FittedModel | TreeEnsemble


def load_model(spark: SparkSession, path: str) -> TrainedModel:
    """Load the `TreeEnsemble` or `FittedModel` saved at `path`."""
    return (
        TreeEnsemble
        if HadoopFileSystem(spark, path).glob(f"{path}/{TREES_FILE}")
        else FittedModel
    ).load(spark, path)


def fit_fold_models(
    learner: Learner, df: DataFrame, folds: Sequence[int]
) -> list[TrainedModel]:
    """Fit one model per fold with that fold held out. The fits share passes over the data or run in parallel."""
    if isinstance(learner, RegularizedBoosting):
        return boost(learner, df, held_out=folds)
    return parallel_map(
        df.sparkSession,
        lambda fold: fit(learner, df.filter(col("fold") != fold)),
        folds,
    )


def fit(
    learner: Learner,
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    profile: TrainingProfile | None = None,
) -> TrainedModel:
    """Fit a model on labelled data, deriving class weights and scaling from that data only.

    The feature vectors are repartitioned by user into the learner's task count and checkpointed. This makes row
    sampling, and therefore the model, independent of input partitioning and core count. It also lets Spark recover
    from executor loss by rereading the checkpoint instead of recomputing the features.
    """
    if isinstance(learner, RegularizedBoosting):
        return boost(learner, train_df, features)[0]
    profile = profile or TrainingProfile.of(
        train_df, features if learner.standardizes else ()
    )
    *transformers, estimator = learner.stages(features, profile)
    active_weight, dropout_weight = learner.class_weights(profile)
    repartitioned_df = train_df.repartition(
        learner.tasks(profile), "user_id"
    ).sortWithinPartitions("user_id")
    vectors = (
        PipelineModel(transformers)
        .transform(repartitioned_df)
        .select(
            "features",
            col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
            when(col(LABEL) == 1, dropout_weight)
            .otherwise(active_weight)
            .alias("weight"),
        )
    )
    estimator.setWeightCol("weight").setProbabilityCol("class_probabilities")
    classifier = estimator.fit(checkpoint_frame(vectors))
    _clear_training_summary(train_df.sparkSession, classifier)
    return FittedModel(PipelineModel([*transformers, classifier]), tuple(features))


def _clear_training_summary(
    spark: SparkSession, classifier: ClassificationModel
) -> None:
    """Clear the training summary, which references the session and would be serialized into every scoring task.

    Spark 4.1 cannot serialize a session that has observed metrics, and has no public API to drop the summary.
    """
    if isinstance(classifier, HasTrainingSummary):
        classifier._java_obj.setSummary(spark._jvm.scala.Option.empty())
