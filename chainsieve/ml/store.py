"""Versioned model storage, with a model registry and an audited activation log."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chainsieve import schemas
from chainsieve.functions.times import utc_now
from chainsieve.ml.model import FraudModel, read_metadata
from chainsieve.operators.registry import NO_VERSION, get_latest_model_info
from chainsieve.session import create_small_df
from chainsieve.sources import files
from chainsieve.sources.audit_trail import AuditTrail
from chainsieve.sources.tables import read_or_empty


@dataclass(frozen=True)
class ActivationLog:
    """The history of activated model versions, stored as sequentially numbered marker files in a directory."""

    spark: SparkSession
    path: str
    trail: AuditTrail

    def versions(self) -> list[str]:
        return [name.split("-", 1)[1] for name in files.children(self.spark, self.path)]

    def current(self) -> str | None:
        return next(reversed(self.versions()), None)

    def switch(
        self,
        version: str,
        metrics: Mapping,
        reason: str | None,
        event_time: datetime,
        default_old_version: str = NO_VERSION,
    ) -> None:
        """Activate a version as of ``event_time``, unless already active. The change is audited before it takes effect."""
        history = self.versions()
        if history and history[-1] == version:
            return
        event = {
            **metrics.get("train", {}),
            "event_type": "model_change",
            "event_id": f"{version}#{len(history)}" if version in history else version,
            "event_time": event_time,
            "model_version": version,
            "old_version": history[-1] if history else default_old_version,
            "change_reason": reason,
        }
        self.trail.append(create_small_df(self.spark, [event], schemas.AUDIT_EVENT))
        files.write_text(self.spark, f"{self.path}/{len(history):08d}-{version}", "")


@dataclass(frozen=True)
class ModelStore:
    """A directory containing ``models/<version>``, the ``registry`` table and the ``audit`` trail of model changes."""

    spark: SparkSession
    path: str

    @property
    def trail(self) -> AuditTrail:
        return AuditTrail(self.spark, f"{self.path}/audit")

    def model_path(self, version: str) -> str:
        return f"{self.path}/models/{version}"

    def registry(self) -> DataFrame:
        return read_or_empty(
            self.spark, f"{self.path}/registry", schemas.MODEL_REGISTRY
        )

    def register(self, entries: DataFrame) -> None:
        """Append registry entries, such as those from an older registry, skipping versions already registered."""
        new_entries = entries.join(self.registry(), "version", "left_anti")
        new_entries.write.mode("append").parquet(f"{self.path}/registry")

    def publish(self, model: FraudModel, reason: str | None = None) -> None:
        """Save, register and activate a model."""
        previous_version = self.current_version()
        model.save(self.spark, self.model_path(model.version))
        entry = {
            "version": model.version,
            "algorithm": model.algorithm,
            "training_date": model.training_date,
            "feature_names": model.feature_names,
            "train_samples": model.train_samples,
            "train_metrics": model.metrics.get("train"),
            "validation_metrics": model.metrics.get("test"),
            "change_reason": reason,
        }
        self.register(create_small_df(self.spark, [entry], schemas.MODEL_REGISTRY))
        self._activations.switch(
            model.version, model.metrics, reason, utc_now(), previous_version
        )

    def activate(self, version: str, reason: str | None = None) -> None:
        """Activate a saved version, for example to roll back."""
        metadata = read_metadata(self.spark, self.model_path(version))
        self._activations.switch(version, metadata["metrics"], reason, utc_now())

    def current_version(self) -> str:
        """Return the active version, falling back to the latest registered version and then to ``none``."""
        if active := self._activations.current():
            return active
        latest = get_latest_model_info(self.registry()).first()
        return latest.version if latest else NO_VERSION

    def active_version(self) -> str:
        """Return the active version. This takes one directory listing, so it is cheap enough for every micro-batch."""
        version = self._activations.current()
        if version is None:
            raise FileNotFoundError(
                f"There is no active model in {self.path}; train one first"
            )
        return version

    def load(self, version: str | None = None) -> FraudModel:
        return FraudModel.load(
            self.spark, self.model_path(version or self.active_version())
        )

    @property
    def _activations(self) -> ActivationLog:
        return ActivationLog(self.spark, f"{self.path}/activations", self.trail)
