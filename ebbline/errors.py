"""Exceptions raised when a job cannot process its input."""


class InvalidInputError(ValueError):
    """A table, model or setting does not meet a job's requirements."""


class EmptyInputError(InvalidInputError):
    """A stage that requires non-empty input received no rows."""


class NoConvergenceError(ArithmeticError):
    """Model fitting did not converge within the maximum number of iterations."""


class NoSourceError(FileNotFoundError):
    """None of the enabled order sources has any input."""


class IncompleteFetchError(InvalidInputError):
    """The order API stopped returning valid responses before the last page."""
