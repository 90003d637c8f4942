"""Model registry that stores fitted models in the lake, so new rows can be scored without retraining."""

import uuid
from datetime import date
from typing import Any

from pyspark.ml import PipelineModel

from marketwake.storage.lake import Lake

# Models are trained on data before this date and evaluated on the rest.
DEFAULT_HOLDOUT_START = date(2026, 3, 1)


def save_model(lake: Lake, name: str, model: PipelineModel, **metrics: Any) -> None:
    """Save a new model version and record it as current with its holdout `metrics`. Earlier versions are kept."""
    version = uuid.uuid4().hex
    model.save(f"{lake.root}/models/{name}/{version}")
    lake.report(f"models/{name}", version=version, **metrics)


def load_model(lake: Lake, name: str) -> PipelineModel:
    latest_report = lake.last_report(f"models/{name}")
    if not latest_report:
        raise FileNotFoundError(f"{lake.root} holds no model named {name!r}")
    return PipelineModel.load(f"{lake.root}/models/{name}/{latest_report['version']}")
