"""Exceptions that abort a job before it modifies any data."""

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when an input or setting is invalid."""


class InputRejectedError(InputError):
    """Raised when a step finds ``count`` invalid files or rows that it cannot skip. Its table is left unchanged.

    ``offenders`` lists each one with its error, and ``reason`` is the rejection category.
    """

    def __init__(self, reason: str, rejected_df: DataFrame, count: int, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason
        self.offenders = rejected_df
        self.count = count

    @classmethod
    def raise_if_any(
        cls,
        reason: str,
        files_df: DataFrame,
        excluded_df: DataFrame | None = None,
        message: str = "cannot be used",
    ) -> None:
        """Raise if any invalid files remain in ``files_df`` after removing those that match ``excluded_df``."""
        rejected_df = (
            files_df
            if excluded_df is None
            else files_df.join(excluded_df, excluded_df.columns, "left_anti")
        )
        if count := rejected_df.count():
            example = rejected_df.orderBy(rejected_df.columns[0]).first().asDict()
            raise cls(
                reason,
                rejected_df,
                count,
                f"{count} of the files {message}, such as {example}",
            )


class PublishRejectedError(InputRejectedError):
    """Raised when a strict publish finds constraint violations. The production table is left unchanged."""

    def __init__(self, staged_rows: int, bad_rows: int, quarantine_df: DataFrame):
        detail = f"{bad_rows} of {staged_rows} staged rows break a constraint; see the quarantine"
        super().__init__("bad_row", quarantine_df, bad_rows, detail)
        self.offered_rows = staged_rows
        self.bad_rows = bad_rows
        self.quarantine = quarantine_df
