"""Directory layout of a deployment."""

from dataclasses import dataclass

from txrisk.sources.topics import FolderTopic


@dataclass(frozen=True)
class Site:
    """Storage locations shared by a deployment's pipeline jobs."""

    root: str

    @property
    def store(self) -> str:
        return f"{self.root}/transactions"

    @property
    def set_aside(self) -> str:
        return f"{self.root}/payments_set_aside"

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def rejects(self) -> str:
        return f"{self.root}/feature_rejects"

    @property
    def validation(self) -> str:
        return f"{self.root}/validation"

    @property
    def done(self) -> str:
        """Directory of completion markers for steps that must run only once."""
        return f"{self.root}/done"

    @property
    def profiles(self) -> str:
        return f"{self.root}/profiles"

    @property
    def registry(self) -> str:
        return f"{self.root}/registry"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def questions(self) -> FolderTopic:
        return FolderTopic(f"{self.root}/topics/vectors")

    @property
    def answers(self) -> FolderTopic:
        return FolderTopic(f"{self.root}/topics/answers")

    @property
    def scorer_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/vector_scorer"
