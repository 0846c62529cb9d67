"""Statistical models of read behaviour, opt-outs and send list volumes."""


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging and is thus unreliable."""
