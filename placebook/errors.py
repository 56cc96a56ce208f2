"""Exceptions reported to the user as error messages instead of Spark stack traces."""


class PlacebookError(Exception):
    """Raised when a run cannot continue with the given input or configuration."""


class EmptyRunError(PlacebookError):
    """Raised when no language has any rows to write or publish."""


class DocumentWriteError(PlacebookError):
    """Raised when document writes fail. `errors` holds the failures, `written` the successes."""

    def __init__(self, errors: dict[str, Exception], written: list):
        super().__init__(
            "; ".join(f"{language}: {error!r}" for language, error in errors.items())
        )
        self.errors, self.written = errors, written
