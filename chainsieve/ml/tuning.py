"""Hyperparameter tuning by cross-validation of an algorithm's full pipeline.

Rows are assigned to folds of exact sizes and materialized once. Imputation and scaling are part of the pipeline, so
they are refitted for each fold without its held-out rows.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, posexplode_outer

from chainsieve.functions.times import utc_now
from chainsieve.ml.mllib import FRAUD_PROBABILITY_ABOVE, RandomForest
from chainsieve.ml.model import (
    DEFAULT_ALGORITHM,
    FraudModel,
    resolve_algorithm,
    build_fraud_pipeline,
)
from chainsieve.ml.preparation import (
    INPUTS_COL,
    InputPreparer,
    TrainingSet,
    build_training_set,
)
from chainsieve.ml.shallow_forests import score_at_depths
from chainsieve.ml.stages import Algorithm, ParamWithDefault, PersistableStage
from chainsieve.ml.training import with_known_labels
from chainsieve.operators.evaluation import metrics_with_auc
from chainsieve.operators.splitting import SEED, with_random_key, with_folds
from chainsieve.schemas import BOOLEAN, DOUBLE, INT, LONG, build_schema
from chainsieve.session import run_concurrently, create_small_df

DEFAULT_NUM_FOLDS = 5
MAX_PARALLEL_FOLDS = 8

_EMPTY_METRICS = Row(samples=0, auc=None)

# Maps each hyperparameter name to its candidate values.
ParamGrid = Mapping[str, Sequence[float]]


class ExactAucEvaluator(PersistableStage, Evaluator):
    """Computes the exact ROC AUC. Returns 0.5 if only one class is present, since models cannot be ranked then."""

    score = ParamWithDefault("column that orders the rows", "confidence")

    def _evaluate(self, dataset: DataFrame) -> float:
        auc = metrics_with_auc(dataset, score=self.settings.score).first().auc
        return 0.5 if auc is None else auc


class TuningResult(NamedTuple):
    """The best model, and every hyperparameter combination tried with its ``mean_auc`` and ``auc_std``."""

    model: FraudModel
    trials: list[dict]


def tune(
    features: DataFrame,
    grid: ParamGrid,
    algorithm: Algorithm | str = DEFAULT_ALGORITHM,
    folds: int = DEFAULT_NUM_FOLDS,
    seed: int = SEED,
) -> TuningResult:
    """Select the hyperparameters with the best mean AUC using MLlib's ``CrossValidator``, then refit on all rows."""
    start_time, algorithm, combinations = (
        utc_now(),
        resolve_algorithm(algorithm).with_settings(seed=seed),
        _expand_grid(grid),
    )
    train_df, row_count, input_cols = _build_cv_training_set(features, folds, seed)
    validator = CrossValidator(
        estimator=build_fraud_pipeline(algorithm, input_cols),
        estimatorParamMaps=[
            _build_param_map(algorithm, params) for params in combinations
        ],
        evaluator=ExactAucEvaluator(score=algorithm.ranking_column),
        numFolds=folds,
        foldCol="fold",
        parallelism=len(combinations),
    )
    cv_model = validator.fit(train_df.withColumn("fold", col("fold") - 1))
    trials = [
        params | {"mean_auc": float(mean), "auc_std": float(std)}
        for params, mean, std in zip(
            combinations, cv_model.avgMetrics, cv_model.stdMetrics, strict=True
        )
    ]
    best_algorithm = algorithm.with_settings(
        **combinations[_find_best_index(cv_model.avgMetrics)]
    )
    return TuningResult(
        FraudModel.of(cv_model.bestModel, best_algorithm, row_count, start_time), trials
    )


def cross_validate(
    features: DataFrame,
    grid: ParamGrid,
    algorithm: Algorithm | str = DEFAULT_ALGORITHM,
    folds: int = DEFAULT_NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the held-out ROC AUC for each hyperparameter combination and fold, using the same folds as ``tune``.

    ``is_best`` marks the combination with the highest ``mean_auc``, with ties broken by grid order. Unlike
    ``CrossValidator``, this runs folds in parallel, reports per-fold metrics and fits no final model. For random
    forests that differ only in depth, only the deepest is trained, so extra depths add little cost. The number of
    forests trained concurrently is limited to what fits in the executors' cache.
    """
    algorithm, combinations = resolve_algorithm(algorithm).with_settings(
        seed=seed
    ), _expand_grid(grid)
    training = _build_cv_training_set(features, folds, seed)
    fold_tasks = [
        partial(_evaluate_fold, training, fold, algorithm, combinations)
        for fold in range(1, folds + 1)
    ]
    parallelism = _choose_fold_parallelism(training, folds, algorithm, combinations)
    candidate_results = list(
        zip(
            *run_concurrently(features.sparkSession, *fold_tasks, at_once=parallelism),
            strict=True
        )
    )

    mean_aucs = [_mean_auc(results) for results in candidate_results]
    report_rows = [
        (
            *combinations[index].values(),
            fold,
            result.samples,
            result.auc,
            mean_aucs[index],
            index == _find_best_index(mean_aucs),
        )
        for index, results in enumerate(candidate_results)
        for fold, result in enumerate(results, start=1)
    ]
    param_types = {
        name: INT if all(isinstance(value, int) for value in values) else DOUBLE
        for name, values in grid.items()
    }
    schema = build_schema(
        **param_types,
        fold=INT,
        holdout_rows=LONG,
        auc=DOUBLE,
        mean_auc=DOUBLE,
        is_best=BOOLEAN
    )
    return create_small_df(features.sparkSession, report_rows, schema)


def _expand_grid(grid: ParamGrid) -> list[dict]:
    return [dict(zip(grid, values, strict=True)) for values in product(*grid.values())]


def _build_param_map(algorithm: Algorithm, params: Mapping) -> dict:
    return {algorithm.getParam(name): value for name, value in params.items()}


def _build_cv_training_set(features: DataFrame, folds: int, seed: int) -> TrainingSet:
    return build_training_set(
        with_known_labels(with_folds(with_random_key(features, seed), folds, seed)),
        seed=seed,
    )


def _choose_fold_parallelism(
    training: TrainingSet,
    folds: int,
    algorithm: Algorithm,
    combinations: Sequence[dict],
) -> int:
    """Limit concurrent folds. Each forest caches a copy of the data; too many would spill and read from disk every pass."""
    if not isinstance(algorithm, RandomForest):
        return MAX_PARALLEL_FOLDS
    spark = training.rows.sparkSession
    train_row_count = training.size - training.size // folds
    cache_capacities = [
        algorithm.with_settings(**params).fits_in_cache(spark, train_row_count)
        for params in combinations
    ]
    return max(min([*cache_capacities, MAX_PARALLEL_FOLDS]), 1)


def _evaluate_fold(
    training: TrainingSet, fold: int, algorithm: Algorithm, combinations: Sequence[dict]
) -> list[Row]:
    """Evaluate each combination on ``fold`` after training on the other folds. Preprocessing is fitted once and shared."""
    train_df = training.rows.filter(col("fold") != fold)
    holdout_df = training.rows.filter(col("fold") == fold)
    prepare = (
        InputPreparer(featuresCol=INPUTS_COL, inputs=training.inputs)
        .fit(train_df)
        .transform
    )
    evaluate = (
        _evaluate_forest_combinations
        if isinstance(algorithm, RandomForest)
        else _evaluate_param_combinations
    )
    return evaluate(
        algorithm.with_settings(featuresCol=INPUTS_COL),
        combinations,
        prepare(train_df),
        prepare(holdout_df),
    )


def _evaluate_param_combinations(
    algorithm: Algorithm,
    combinations: Sequence[dict],
    seen: DataFrame,
    unseen: DataFrame,
) -> list[Row]:
    models = Pipeline(stages=algorithm.stages()).fit(
        seen, [_build_param_map(algorithm, params) for params in combinations]
    )
    return [
        metrics_with_auc(
            model.transform(unseen), score=algorithm.ranking_column
        ).first()
        for model in models
    ]


def _evaluate_forest_combinations(
    forest: RandomForest,
    combinations: Sequence[dict],
    seen: DataFrame,
    unseen: DataFrame,
) -> list[Row]:
    """Evaluate forest combinations. Those differing only in depth share one fit and one pass over the held-out rows."""
    param_groups, results = defaultdict(dict), {}
    for index, params in enumerate(combinations):
        shared_params = tuple(item for item in params.items() if item[0] != "max_depth")
        param_groups[shared_params][index] = params.get(
            "max_depth", forest.settings.max_depth
        )
    for shared_params, depth_by_index in param_groups.items():
        indices, depths = zip(*depth_by_index.items(), strict=True)
        deepest_model = forest.with_settings(
            **dict(shared_params), max_depth=max(depths)
        ).fit(seen)
        exploded_confidences = posexplode_outer("confidences").alias(
            "member", "confidence"
        )
        scored_df = score_at_depths(deepest_model, unseen, depths).select(
            "label", exploded_confidences
        )
        predictions_df = scored_df.withColumn(
            "prediction", (col("confidence") > FRAUD_PROBABILITY_ABOVE).cast("int")
        )
        results |= {
            indices[result.member]: result
            for result in metrics_with_auc(predictions_df, ["member"]).collect()
        }
    return [results.get(index, _EMPTY_METRICS) for index in range(len(combinations))]


def _mean_auc(results: Sequence[Row]) -> float | None:
    aucs = [result.auc for result in results if result.auc is not None]
    return fmean(aucs) if aucs else None


def _find_best_index(mean_aucs: Sequence[float | None]) -> int:
    return max(
        range(len(mean_aucs)),
        key=lambda index: -1 if mean_aucs[index] is None else mean_aucs[index],
    )
