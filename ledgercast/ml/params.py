"""Shared parameter handling for ML stages: keyword configuration and JSON persistence."""

from collections.abc import Callable
from typing import Any, ClassVar, Self

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable

from ledgercast.errors import ConfigurationError


def param(name: str, converter: Callable[[Any], Any], description: str) -> Param:
    return Param(Params._dummy(), name, description, converter)


class Configurable(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages and evaluators that declare their default parameter values in ``defaults``."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self.defaults)
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        """Set the parameters whose values are not ``None``."""
        if unknown_params := [name for name in params if not self.hasParam(name)]:
            raise ConfigurationError(
                f"{type(self).__name__} has no parameter {', '.join(unknown_params)}"
            )
        return self._set(
            **{name: value for name, value in params.items() if value is not None}
        )
