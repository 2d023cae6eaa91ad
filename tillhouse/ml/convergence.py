"""Solver convergence checks. The iteration limit is only a safeguard, and reaching it fails the job."""

MAX_ITERATIONS = 1000


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit, leaving the model unreliable."""


def require_convergence(solver_name: str, iterations: int, max_iterations: int) -> None:
    """Raise `ConvergenceError` if the solver reached its iteration limit."""
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"{solver_name} has not converged after {iterations} iterations"
        )
