"""Exceptions raised by jobs."""


class RowsLostError(RuntimeError):
    """Input and output row counts differ in a job that must preserve every row."""


class NotConvergedError(RuntimeError):
    """An iterative fit reached its iteration limit before converging."""


class ReportFailedError(RuntimeError):
    """A report in the suite failed. Earlier reports are already written and remain complete."""

    def __init__(self, report: str):
        super().__init__(f"report {report} failed")
        self.report = report
