"""The model registry: a table with one row per model version, so its size is independent of payment volume."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from txrisk import schemas
from txrisk.models import LogisticModel
from txrisk.sources.keyed import KeyedTable
from txrisk.sources.saved_models import model_from_row
from txrisk.sources.tables import create_small_df

# A vector model takes standardised vectors; a request model takes the unscaled feature columns.
VECTOR_MODEL = "vector_model"
REQUEST_MODEL = "request_model"

# Lifecycle stages of a model version.
UNSTAGED = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"

LATEST = "latest"


class ModelNotFound(LookupError):
    """The registry has no such model or version."""


@dataclass(frozen=True)
class ModelVersion:
    """A single registry entry."""

    name: str
    version: int
    stage: str
    model: LogisticModel
    run_id: str | None = None


class Registry:
    """A snapshot of the registry, loaded when it is opened. Every change is written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = _registry_table(spark, path)
        self._entries = [
            ModelVersion(
                row.model_name,
                row.model_version,
                row.model_stage,
                model_from_row(row),
                row.run_id,
            )
            for row in self._table.read().collect()
        ]

    def read(self) -> DataFrame:
        """Read the registry table."""
        return self._table.read()

    def versions(self, name: str) -> list[ModelVersion]:
        """Return all versions of a model, oldest first."""
        matches = sorted(
            (entry for entry in self._entries if entry.name == name),
            key=lambda entry: entry.version,
        )
        if not matches:
            raise ModelNotFound(
                f"The registry at {self._table.path} has no model named {name!r}."
            )
        return matches

    def models(self, name: str) -> dict[int, LogisticModel]:
        """Return the models registered under ``name``, keyed by version number."""
        return {entry.version: entry.model for entry in self.versions(name)}

    def get(self, name: str, version: int | str = LATEST) -> ModelVersion:
        """Return a version by number, the latest overall (``"latest"``) or the latest in a stage (``"Production"``)."""
        for entry in reversed(self.versions(name)):
            if str(version).lower() in (
                LATEST,
                entry.stage.lower(),
                str(entry.version),
            ):
                return entry
        raise ModelNotFound(
            f"The registry at {self._table.path} has no version {version!r} of {name!r}."
        )

    def registered_by(self, name: str, run_id: str) -> ModelVersion | None:
        """Return the version registered by a training run, or ``None`` if it has not registered one."""
        return next(
            (
                entry
                for entry in self._entries
                if (entry.name, entry.run_id) == (name, run_id)
            ),
            None,
        )

    def register(self, name: str, model: LogisticModel, run_id: str) -> ModelVersion:
        """Register a model as the next version, with no stage. Idempotent for a given ``name`` and ``run_id``."""
        if existing_entry := self.registered_by(name, run_id):
            return existing_entry
        latest_version = max(
            (entry.version for entry in self._entries if entry.name == name), default=0
        )
        new_entry = ModelVersion(name, latest_version + 1, UNSTAGED, model, run_id)
        self._save([*self._entries, new_entry])
        return new_entry

    def promote(self, name: str, version: int) -> None:
        """Promote a version to production and archive the model's other production versions."""
        target_entry = self.get(name, version)

        def update_stage(entry: ModelVersion) -> ModelVersion:
            if entry == target_entry:
                return replace(entry, stage=PRODUCTION)
            return (
                replace(entry, stage=ARCHIVED)
                if (entry.name, entry.stage) == (name, PRODUCTION)
                else entry
            )

        self._save([update_stage(entry) for entry in self._entries])

    def _save(self, entries: list[ModelVersion]) -> None:
        rows = (
            asdict(entry.model)
            | dict(
                model_name=entry.name,
                model_version=entry.version,
                model_stage=entry.stage,
                run_id=entry.run_id,
            )
            for entry in entries
        )
        self._table.replace(create_small_df(self._table.spark, rows, schemas.REGISTRY))
        self._entries = entries


def create_registry(
    spark: SparkSession, registry: str, source: str | None = None
) -> None:
    """Create a writable registry, either empty or copied from ``source``. Do nothing if it already exists."""
    table = _registry_table(spark, registry)
    if not table.exists():
        table.replace(
            _registry_table(spark, source).read()
            if source
            else create_small_df(spark, [], schemas.REGISTRY)
        )


def _registry_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.REGISTRY, ("model_name", "model_version"))
