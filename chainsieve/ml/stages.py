"""Base classes for this package's estimators and models, which work alongside MLlib stages in any ``Pipeline``."""

from types import SimpleNamespace
from typing import Any, ClassVar

from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable

from chainsieve.operators.splitting import SEED


class ParamWithDefault(Param):
    """A ``Param`` that has a default value and takes its name from the class attribute it is assigned to."""

    def __init__(self, doc: str, default: Any = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage whose entire state is held in JSON-serializable params, so Spark can save and load it."""

    def __init__(self, **parameters: Any):
        super().__init__()
        self._setDefault(
            **{
                param.name: param.default
                for param in self.params
                if isinstance(param, ParamWithDefault)
            }
        )
        self._set(**parameters)

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of each ``ParamWithDefault``."""
        return SimpleNamespace(
            **{
                param.name: self.getOrDefault(param)
                for param in self.params
                if isinstance(param, ParamWithDefault)
            }
        )


class Algorithm(PersistableStage, Estimator, HasFeaturesCol, HasSeed):
    """Base class for fraud estimators, trained on a prepared feature vector and, if supervised, a ``label`` column."""

    name: ClassVar[str]
    # The output column that best ranks rows by fraud risk.
    ranking_column: ClassVar[str] = "confidence"

    seed = ParamWithDefault("seed of all random choices", SEED)

    def stages(self) -> list[Estimator | Transformer]:
        """Return this estimator and any downstream stages needed to produce ``prediction`` and ``confidence``."""
        return [self]

    def with_settings(self, **parameters: Any) -> "Algorithm":
        return self.copy(
            {self.getParam(name): value for name, value in parameters.items()}
        )
