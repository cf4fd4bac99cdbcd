"""Newton's method for smooth, convex losses, run on the driver between Spark aggregations."""

import math

import numpy as np

_MAX_ITERATIONS = 100

# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-5


class NewtonOptimizer:
    """Damped Newton optimizer whose loss is evaluated by the caller.

    Until `done`, aggregate the loss, gradient and Hessian at `trial`, then call `advance`.

    A full step would overshoot where the loss is nearly flat, such as when a category perfectly
    predicts the label. Each step is therefore capped at twice the size of the previous one, or a
    quarter of its size if it was rejected.
    """

    def __init__(self, start: np.ndarray):
        self.done = False
        self._best = start
        self._best_loss = math.inf
        self._derivatives = None
        self._step = np.zeros_like(start)
        self._n_steps = 0

    @property
    def trial(self) -> np.ndarray:
        """The next point to evaluate, or the solution after convergence."""
        return self._best + self._step

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Compute the next step, backtracking to the best point if the trial increased the loss."""
        self._n_steps += 1
        if self._n_steps > _MAX_ITERATIONS:
            raise ArithmeticError(
                f"the fit did not converge in {_MAX_ITERATIONS} steps"
            )
        improved = loss <= self._best_loss * (1 + 1e-12)
        if improved:
            self._best, self._best_loss, self._derivatives = (
                self.trial,
                loss,
                (gradient, hessian),
            )
        gradient, hessian = self._derivatives
        max_step = np.abs(self._step).max() * (2 if improved else 0.25) or math.inf

        self._step = -np.linalg.solve(hessian, gradient)
        self.done = bool(
            (np.abs(self._step) < _STEP_TOLERANCE * (1 + np.abs(self._best))).all()
        )
        # Damping the Hessian shortens the step in flat directions with little effect on the others.
        damping = np.linalg.norm(gradient) / max_step / 1024
        while not self.done and np.abs(self._step).max() > max_step:
            self._step = -np.linalg.solve(
                hessian + damping * np.eye(len(gradient)), gradient
            )
            damping *= 2
