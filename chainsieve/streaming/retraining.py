"""Automated retraining: train and publish a new model version after each feature refresh.

Scoring streams that use the store's active model pick up each new version automatically.
"""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from chainsieve.jobs.feature_run import DEFAULT_RUN, RunSettings, read_split_files
from chainsieve.jobs.runs import error_message
from chainsieve.ml.model import DEFAULT_ALGORITHM, resolve_algorithm, fit_model
from chainsieve.ml.stages import Algorithm
from chainsieve.ml.store import ModelStore
from chainsieve.ml.training import with_known_labels
from chainsieve.schemas import DOUBLE, LONG, STRING, build_schema
from chainsieve.session import create_small_df
from chainsieve.sources.json_files import read_json_or_empty, write_json
from chainsieve.sources.workspace import stored, transient_results
from chainsieve.streaming.callbacks import notify
from chainsieve.streaming.feature_refresh import (
    REFRESH_SECONDS,
    run_feature_refresh_loop,
)

RETRAINING_REPORT = build_schema(
    build_schema(
        run_id=STRING,
        status=STRING,
        train_samples=LONG,
        test_samples=LONG,
        positives=LONG,
    ),
    build_schema(old_version=STRING, model_version=STRING, auc=DOUBLE, error=STRING),
)


@dataclass(frozen=True)
class RetrainingConfig:
    """Retraining settings. ``check`` receives each refresh manifest before training and can raise to abort that run.

    If ``min_auc`` is set, a model is published only if its AUC on the run's test split meets that threshold.
    """

    store: ModelStore
    algorithm: Algorithm | str = DEFAULT_ALGORITHM
    min_auc: float | None = None
    check: Callable[[dict], None] | None = None

    def __post_init__(self) -> None:
        resolve_algorithm(self.algorithm)

    def train(self, df: DataFrame, seed: int, reason: str) -> dict:
        """Fit on the full train split, evaluate on both splits, and publish the model unless it fails ``min_auc``."""
        model = fit_model(
            df.filter("split = 'train'"), self.algorithm, seed=seed
        ).evaluated(df)
        auc = model.metrics.get("test", {}).get("auc")
        if self.min_auc is not None and (auc is None or auc < self.min_auc):
            return {"status": "rejected", "auc": auc}
        self.store.publish(model, reason)
        return {"status": "trained", "auc": auc, "model_version": model.version}


def run_retraining_loop(
    blocks: DataFrame,
    output: str,
    config: RetrainingConfig,
    interval_seconds: float | None = REFRESH_SECONDS,
    settings: RunSettings = DEFAULT_RUN,
    on_report: Callable[[dict], None] | None = None,
    stop_event: Event | None = None,
) -> None:
    """Refresh the features at every interval until ``stop_event`` is set, and retrain after each refresh.

    Every run is reported to ``on_report`` and the retraining log (see ``read_retraining_log``) with the status
    ``trained``, ``rejected``, ``no_data``, ``refresh_error`` or ``callback_error``. Any retraining failure is logged
    as ``callback_error``, and the current model stays active until a later run succeeds.
    """
    spark = blocks.sparkSession

    def retrain_and_report(manifest: dict) -> None:
        report = {"run_id": manifest["run_id"], "error": manifest.get("error")}
        report |= {
            key: manifest.get(key, 0) for key in ("train_samples", "test_samples")
        }
        try:
            report |= dict.fromkeys(
                ("old_version", "model_version"), config.store.current_version()
            )
            with transient_results(spark):
                labelled_df = stored(
                    with_known_labels(read_split_files(spark, manifest))
                )
                report["positives"] = labelled_df.filter("label = 1").count()
                if config.check:
                    config.check(manifest)
                if report["train_samples"]:
                    report |= config.train(
                        labelled_df,
                        settings.seed,
                        f"retraining on run {manifest['run_id']}",
                    )
                else:
                    report["status"] = (
                        "refresh_error" if manifest["status"] == "error" else "no_data"
                    )
        except Exception as error:
            report |= {"status": "callback_error", "error": error_message(error)}
            raise
        finally:
            notify(on_report, report)
            write_json(
                create_small_df(spark, [report], RETRAINING_REPORT),
                f"{output}/retrainings",
                append=True,
            )

    run_feature_refresh_loop(
        blocks, output, interval_seconds, settings, retrain_and_report, stop_event
    )


def read_retraining_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``RETRAINING_REPORT`` rows and add ``run_number``. There is one row per refresh at any data volume."""
    reports = read_json_or_empty(spark, f"{output}/retrainings", RETRAINING_REPORT)
    return reports.select(
        row_number().over(Window.orderBy("run_id")).alias("run_number"), "*"
    )
