"""A bidirectional gated recurrent network in numpy: forward pass, backpropagation through time, Adam.

Inputs come as gate activations: ``x`` is (steps, 3 * units, rows) with update, reset and candidate
one below the other, one such array per direction. Rows advance together, so a step costs a few
array operations however many windows it moves; as they lie along the last axis, each gate is one
contiguous block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """By tanh, which never overflows. Overwrites ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def softmax(x: np.ndarray, axis: int = -2) -> np.ndarray:
    """Over classes, which lie on the last axis but one, as units do."""
    e = np.exp(x - x.max(axis=axis, keepdims=True))
    e /= e.sum(axis=axis, keepdims=True)
    return e


def step(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step: next state, and the gates that the backward pass needs."""
    n = len(h)
    a = u @ h
    gates = sigmoid(x[: 2 * n] + a[: 2 * n])
    z, r, inner = gates[:n], gates[n:], a[2 * n :]
    new = np.tanh(x[2 * n :] + r * inner)
    return new + z * (h - new), z, r, new, inner


def forward(x: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States after every step (steps, units, rows), from a zero state, and what backward() needs."""
    h = np.zeros((u.shape[1], x.shape[2]), np.float32)
    states, seen = [], []
    for xt in x:
        before = h
        h, *gates = step(xt, h, u)
        states.append(h)
        seen.append((before, *gates))
    return np.stack(states), seen


def backward(d_states: np.ndarray, seen: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of ``u``, given those of all states."""
    du, dh, dx = np.zeros_like(u), np.zeros_like(d_states[0]), []
    for d, (before, z, r, new, inner) in zip(d_states[::-1], seen[::-1], strict=True):
        dh = dh + d
        d_new = dh * (1 - z) * (1 - new * new)
        dz = dh * (before - new) * z * (1 - z)
        dr = d_new * inner * r * (1 - r)
        dx.append(np.concatenate([dz, dr, d_new]))
        da = np.concatenate([dz, dr, d_new * r])
        du += da @ before.T
        dh = dh * z + u.T @ da
    return np.stack(dx[::-1]), du


def run(fill: Callable[[int, np.ndarray], object], steps: int, rows: int, u: np.ndarray, reverse: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """The states of step(), in place and without what training needs: pairs of step and state.

    ``fill`` writes the gate activations (3 * units, rows) of a step into the array that it is
    given. The state is overwritten by the next step.
    """
    n = u.shape[1]
    h, x, a = np.zeros((n, rows), np.float32), np.empty((3 * n, rows), np.float32), np.empty((3 * n, rows), np.float32)
    for t in range(steps)[:: -1 if reverse else 1]:
        fill(t, x)
        np.matmul(u, h, out=a)
        gates, new = x[: 2 * n], a[2 * n :]
        gates += a[: 2 * n]
        sigmoid(gates)
        new *= gates[n:]
        new += x[2 * n :]
        np.tanh(new, out=new)
        h -= new
        h *= gates[:n]
        h += new
        yield t, h


class Adam:
    """Adam steps on a dictionary of arrays, in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.t = params, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        scale = min(1.0, 5.0 / (size + 1e-9))
        rate = self.rate * np.sqrt(1 - 0.999**self.t) / (1 - 0.9**self.t)
        for k, g in grads.items():
            g = g * scale
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            self.params[k] -= rate * self.m[k] / (np.sqrt(self.v[k]) + 1e-8)
