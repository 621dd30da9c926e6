"""Explaining the best registered model on a seeded sample of the newest feature snapshot.

The explainer is chosen by model type: exact closed form for linear
models, exact path-dependent values for tree ensembles, and kernel
estimates for anything else.  Every horizon is explained, and rows keep
their keys so attributions can be traced back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorcast.explain import linear as xl
from sensorcast.explain.kernel import explain_any_model
from sensorcast.explain.stored import explain_stored_model
from sensorcast.explain.trees import explain_trees
from sensorcast.models.linear import LinearForecaster
from sensorcast.models.stored import StoredModel
from sensorcast.operators.prepare import sample_rows


def attribute(model, sample: DataFrame, background: DataFrame | None = None, ensembles=None) -> DataFrame:
    """Attributions of ``model`` on ``sample`` with the explainer that fits its type."""
    if isinstance(model, StoredModel):
        return explain_stored_model(sample, model)
    if isinstance(model, LinearForecaster):
        return xl.explain_linear(sample, model, background=background)
    if ensembles is not None:
        return explain_trees(sample, ensembles, model.features)
    bg = background if background is not None else sample
    return explain_any_model(sample, bg, lambda df, keep: model.score(df, keep=keep), model.features)


def explain_model(snapshot: DataFrame, model, sample_size: int = 100, seed: int = 42, ensembles=None) -> DataFrame:
    """Importance ranking per horizon from attributions on a seeded sample of ``snapshot``."""
    sample = model.complete(sample_rows(snapshot, sample_size, seed))
    attributions = attribute(model, sample, ensembles=ensembles)
    return xl.feature_importance(attributions)
