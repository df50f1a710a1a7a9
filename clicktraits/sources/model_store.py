"""Model persistence, with one directory per fold index. Model size depends on the architecture, not on the data."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, fields
from itertools import count, takewhile

import numpy as np
from pyspark.sql import SparkSession

from clicktraits.learning.network import Model, Network
from clicktraits.sources import files


def _serialize_model(model: Model) -> dict:
    return asdict(model) | {"parameters": model.parameters.tolist()}


def _deserialize_model(record: dict) -> Model:
    network_args = {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in record["network"].items()
    }
    model_args = {field.name: record.get(field.name) for field in fields(Model)}
    return Model(
        **model_args
        | {
            "network": Network(**network_args),
            "parameters": np.array(record["parameters"]),
        }
    )


class ModelStore:
    """Stores each model under ``root`` as a JSON file with its architecture, parameters and training metadata."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def path(self, fold_index: int, name: str) -> str:
        return files.join(
            self._root, "saved_models", f"index_{fold_index}", f"{name}.json"
        )

    def _epoch_path(self, run_id: str, epoch: int) -> str:
        return files.join(self._root, "finished_epochs", run_id, f"{epoch}.json")

    def save_epoch(self, run_id: str, models: Sequence[Model]) -> None:
        """Save all models of a training run at the end of an epoch."""
        record = {"models": [_serialize_model(model) for model in models]}
        files.write_json(self._spark, self._epoch_path(run_id, models[0].epoch), record)

    def load_epochs(self, run_id: str) -> list[list[Model]]:
        """Load the models for each completed and fully saved epoch of a training run."""
        epochs = []
        while record := files.read_json(
            self._spark, self._epoch_path(run_id, len(epochs) + 1)
        ):
            epochs.append([_deserialize_model(model) for model in record["models"]])
        return epochs

    def _checkpoint_path(self, run_id: str, checkpoint_number: int) -> str:
        return files.join(
            self._root, "checkpoints", run_id, f"{checkpoint_number}.json"
        )

    def save_checkpoint(
        self, run_id: str, checkpoint_number: int, record: dict
    ) -> None:
        """Save a mid-epoch checkpoint of a training run. Checkpoints are numbered from 1."""
        files.write_json(
            self._spark, self._checkpoint_path(run_id, checkpoint_number), record
        )

    def load_checkpoints(self, run_id: str) -> Iterator[dict]:
        """Iterate over a run's checkpoints in order, stopping at the first missing or incomplete one."""
        return takewhile(
            bool,
            (
                files.read_json(self._spark, self._checkpoint_path(run_id, n))
                for n in count(1)
            ),
        )

    def save(self, fold_index: int, name: str, model: Model, metadata: dict) -> None:
        files.write_json(
            self._spark,
            self.path(fold_index, name),
            {"notes": metadata} | _serialize_model(model),
        )

    def load(self, fold_index: int, name: str) -> tuple[Model, dict] | None:
        """Return the model and its metadata, or None if the file is missing or incomplete."""
        record = files.read_json(self._spark, self.path(fold_index, name))
        return record and (_deserialize_model(record), record["notes"])

    def require(self, fold_index: int, name: str) -> tuple[Model, dict]:
        saved = self.load(fold_index, name)
        if saved is None:
            raise FileNotFoundError(f"no saved model at {self.path(fold_index, name)}")
        return saved
