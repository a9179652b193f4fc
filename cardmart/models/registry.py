"""Model registry that stores versioned models in the warehouse alongside their training data."""

import uuid

from pyspark.ml import PipelineModel

from cardmart.sources.journal import Journal
from cardmart.sources.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model as the latest version of ``name``. Older versions keep their own directories."""
    model_dir = warehouse.folder / "_models" / name
    version_id = uuid.uuid4().hex
    model.save(str(model_dir / version_id))
    version_log = Journal(model_dir / "versions")
    version_log.add({"edition": version_id}, version_log.latest())


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest version of the named model."""
    model_dir = warehouse.folder / "_models" / name
    latest_version = Journal(model_dir / "versions").latest()
    if latest_version is None:
        raise LookupError(f"No model is stored at {model_dir}")
    return PipelineModel.load(str(model_dir / latest_version["edition"]))
