"""Pinball loss evaluator for tuning quantile models with Spark ML."""

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import DataFrame

from ledgercast.errors import MissingInputError
from ledgercast.functions.names import double_literal, quantile_column, quote
from ledgercast.functions.numeric import finite_or_null, pinball_loss
from ledgercast.ml.params import Configurable, param
from ledgercast.profiles import LEVELS


class PinballEvaluator(Configurable, Evaluator, HasLabelCol):
    """Computes the mean pinball loss of the quantile columns (e.g. ``q5``) for ``levels``, skipping incomplete rows."""

    levels = param(
        "levels", TypeConverters.toListFloat, "the quantile levels that are judged"
    )
    defaults = {"levels": list(LEVELS)}

    def isLargerBetter(self) -> bool:
        return False

    def _evaluate(self, dataset: DataFrame) -> float:
        label_col = quote(self.getLabelCol())
        levels = self.getOrDefault(self.levels)
        loss_expr = " + ".join(
            pinball_loss(
                double_literal(level), f"{label_col} - {quantile_column(level)}"
            )
            for level in levels
        )
        [loss] = dataset.selectExpr(f"avg({finite_or_null(loss_expr)})").first()
        if loss is None:
            raise MissingInputError("no row has both a label and forecasts")
        return loss / len(levels)
