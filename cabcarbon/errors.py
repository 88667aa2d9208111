"""Exceptions raised when a job's input or output is missing or invalid."""


class CabCarbonError(Exception):
    """Base class for all cabcarbon exceptions."""


class MissingInputError(CabCarbonError, FileNotFoundError):
    """A required folder, file or table does not exist."""


class MissingColumnsError(CabCarbonError, ValueError):
    """An input is missing required columns."""


class VerificationError(CabCarbonError):
    """A job's output failed validation."""


class IncompleteWriteError(CabCarbonError):
    """A table write was interrupted. Rerun the job before using the table."""


class StaleTableError(CabCarbonError):
    """A table's inputs have changed, so it must be rebuilt before use."""


class UnexpectedFilesError(CabCarbonError, FileExistsError):
    """An output folder cannot be overwritten because it has files no previous run wrote."""
