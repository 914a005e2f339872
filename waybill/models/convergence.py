"""Convergence checks. Fits stop at their tolerance; the iteration limit is only a safeguard."""

MAX_ITERATIONS = 1_000


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit."""


def require_convergence(iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"The fit had not converged after {iterations} iterations"
        )
