"""Versioned model store. A save atomically replaces the served forest and retires old versions.

    MODEL_DIR/versions/SLOT/               the nodes of one model, as Parquet
    MODEL_DIR/versions/SLOT/_model.json    model ID, label lists and input order; written last
    MODEL_DIR/versions/SLOT/_holds/NAME    whether the named scoring run has this version pinned
    MODEL_DIR/versions/SLOT/_RETIRED       tombstone marking the version as no longer loadable

A run deletes only the retired and partially written versions that it created. Those from earlier
runs are never deleted, but later saves reuse their slots, so storage stays bounded either way.

MODEL_DIR may also contain imported models in the ``saved_models`` and ``model_trees`` tables.
These are read-only and are treated as older than every version.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime
from hashlib import sha256
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.models.forest import Forest
from ridecast.models.trees import explode_tree_nodes
from ridecast.schemas import MODEL_INPUTS, MODEL_NODES
from ridecast.sources import folders
from ridecast.sources.tables import read_parquet, read_table, table_path

_ENTRY = "_model.json"
_RETIRED = "_RETIRED"
_HOLDS = "_holds"
_HELD, _RELEASED = "held", "released"


@dataclass(frozen=True)
class _ModelMetadata:
    """Metadata for a saved model. ``serial`` is the save sequence number, or 0 if imported."""

    model_id: int
    trained_at: str
    pu_labels: list[str]
    do_labels: list[str]
    input_order: list[str]
    serial: int = 0
    slot: str | None = None


class ModelStore:
    """A directory of models. Supports one writer (save or retire) and any number of readers."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self._spark = spark
        self._folder = model_dir

    def model_ids(self) -> list[int]:
        """Return the IDs of all loadable models, oldest first. The last is the served model."""
        return [entry.model_id for entry in self._entries()]

    def oldest_id(self) -> int:
        """Return the ID of the oldest model."""
        return self.load_all()[0].model_id

    def load(self, model_id: int | None = None) -> Forest:
        """Load the given model, or the latest by default. Fails if it is missing or incomplete."""
        entries = [
            entry for entry in self._entries() if model_id in (None, entry.model_id)
        ]
        if not entries:
            raise LookupError(f"{self._folder} has no model {model_id or 'at all'}")
        return self._forest(entries[-1])

    def load_all(self) -> list[Forest]:
        """Load all models, oldest first. Trees are read lazily on first use."""
        if not (entries := self._entries()):
            raise LookupError(f"no model has been saved in {self._folder}")
        return [self._forest(entry) for entry in entries]

    def save(
        self, forest: Forest, *, keep: int = 1, model_id: int | None = None
    ) -> int:
        """Publish the forest for serving, under a new ID by default, and ``retire`` old versions.

        A partially completed save is never visible to readers.
        """
        entries = self._entries()
        if model_id is None:
            model_id = (
                max([forest.model_id or 0, *(entry.model_id for entry in entries)]) + 1
            )
        entry = _ModelMetadata(
            model_id,
            datetime.now().isoformat(),
            list(forest.labels["puborough"]),
            list(forest.labels["doborough"]),
            list(forest.input_order),
            serial=max([0, *(entry.serial for entry in entries)]) + 1,
            slot=self.write_trees(forest),
        )
        folders.commit_text(
            self._spark, self._path(entry.slot, _ENTRY), json.dumps(asdict(entry))
        )
        self.retire(keep)
        return model_id

    def write_trees(self, forest: Forest) -> str:
        """Stage the nodes in a free slot, invisible to readers until the metadata is committed."""
        used_slots = {entry.slot for entry in self._versions()}
        slot = next(slot for slot in map(str, count()) if slot not in used_slots)
        folders.claim(self._spark, self._path(slot))
        forest.nodes.select(*MODEL_NODES).write.parquet(
            self._path(slot), mode="overwrite"
        )
        return slot

    def retire(self, keep: int = 1) -> None:
        """Retire all versions except the latest ``keep`` and those pinned by a scoring run."""
        if keep < 1:
            raise ValueError("at least the served version must be kept")
        slots = [entry.slot for entry in self._versions()]
        retained_slots = {*slots[-keep:], *filter(self._is_held, slots[:-keep])}
        for slot in set(self._slots()) - retained_slots:
            folders.touch(self._spark, self._path(slot, _RETIRED))
            folders.remove_if_own(self._spark, self._path(slot))

    def hold(self, run_name: str, model_ids: Collection[int]) -> None:
        """Pin these models so they are not retired, and release the run's other pins."""
        run_hash = sha256(run_name.encode()).hexdigest()
        for entry in self._versions():
            path = self._path(entry.slot, _HOLDS, run_hash)
            if entry.model_id in model_ids:
                folders.write_text(self._spark, path, _HELD)
            elif folders.exists(self._spark, path):
                folders.write_text(self._spark, path, _RELEASED)

    @contextmanager
    def serving(self, run_name: str, model_id: int | None = None) -> Iterator[Forest]:
        """Yield a model pinned until the context exits or, if the job is killed, until a rerun."""
        forest = self.load(model_id)
        self.hold(run_name, [forest.model_id])
        try:
            yield forest
        finally:
            self.hold(run_name, [])

    def _entries(self) -> list[_ModelMetadata]:
        imported = []
        if folders.exists(self._spark, table_path(self._folder, "saved_models")):
            rows = read_table(self._spark, self._folder, "saved_models").collect()
            imported = [
                _ModelMetadata(*row)
                for row in sorted(rows, key=lambda row: row.model_id)
            ]
        return imported + self._versions()

    def _versions(self) -> list[_ModelMetadata]:
        json_texts = (
            folders.read_text(self._spark, self._path(slot, _ENTRY))
            for slot in self._slots()
            if not folders.exists(self._spark, self._path(slot, _RETIRED))
        )
        entries = (_ModelMetadata(**json.loads(text)) for text in json_texts if text)
        return sorted(entries, key=lambda entry: entry.serial)

    def _slots(self) -> list[str]:
        return [
            name
            for name in folders.list_child_names(self._spark, self._path())
            if name.isdigit()
        ]

    def _is_held(self, slot: str) -> bool:
        names = folders.list_child_names(self._spark, self._path(slot, _HOLDS))
        states = (
            folders.read_text(self._spark, self._path(slot, _HOLDS, name))
            for name in names
        )
        return any(state != _RELEASED for state in states)

    def _path(self, *parts: str) -> str:
        return "/".join((self._folder, "versions", *parts))

    def _forest(self, entry: _ModelMetadata) -> Forest:
        labels = {"puborough": entry.pu_labels, "doborough": entry.do_labels}
        if None in labels.values() or sorted(entry.input_order or []) != sorted(
            MODEL_INPUTS
        ):
            raise LookupError(
                f"model {entry.model_id} lacks its label lists or its input order"
            )
        return Forest(labels, entry.input_order, self._nodes(entry), entry.model_id)

    def _nodes(self, entry: _ModelMetadata) -> DataFrame:
        if entry.slot:
            return read_parquet(self._spark, self._path(entry.slot), MODEL_NODES)
        if folders.exists(self._spark, table_path(self._folder, "model_trees")):
            trees = read_table(self._spark, self._folder, "model_trees")
            return explode_tree_nodes(trees.filter(F.col("model_id") == entry.model_id))
        raise LookupError(f"model {entry.model_id} has no trees in {self._folder}")
