"""Exceptions raised by specyard jobs."""


class SpecyardError(Exception):
    """Base class for this library's exceptions."""


class ConfigurationError(SpecyardError):
    """A required setting is missing or invalid."""


class StageError(SpecyardError):
    """A stage or export is missing, partially written, or does not match its manifest."""


class DataQualityError(SpecyardError):
    """A job in strict mode encountered data that would otherwise have been quarantined.

    ``counts`` maps each problem to its number of occurrences.
    """

    def __init__(self, message: str, counts: dict[str, int]):
        self.counts = counts
        details = ", ".join(
            f"{problem}: {count}" for problem, count in sorted(counts.items())
        )
        super().__init__(f"{message} ({details})")


class LoadError(SpecyardError):
    """A target table is missing, cannot accept the rows, or fails post-load reconciliation."""
