"""Exception types that callers may want to handle separately."""


class ConcurrentWriteError(RuntimeError):
    """The lake was modified while a write to it was being prepared."""


class ConvergenceError(RuntimeError):
    """A model fit did not converge within the maximum number of iterations."""


class EmptyUniverseError(ValueError):
    """There are no tickers to store or to load."""


class SnapshotExpiredError(RuntimeError):
    """The files of an earlier lake snapshot have been replaced or deleted."""


class MismatchError(RuntimeError):
    """Stored bars do not match their index or the lake they were copied from."""


class RowCountError(RuntimeError):
    """A job's output row count does not match its input row count."""


class UnknownAdjustmentBasisError(ValueError):
    """Bars cannot be restated because the splits already applied to them are unknown."""


class VendorError(RuntimeError):
    """A vendor call required by the job failed."""


def check_row_count(job_name: str, *, read: int, stored: int) -> None:
    if read != stored:
        raise RowCountError(f"{job_name} read {read} rows but stored {stored}")
