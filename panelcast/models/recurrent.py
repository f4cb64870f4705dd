"""A two-layer LSTM forecaster, trained in parallel with parameter averaging.

In each training round, every task starts from the shared weights and runs mini-batch AdamW over its
own partition. The results are averaged, weighted by sample count (local SGD; Stich, 2019). A round thus
costs one Spark job and one copy of the weights per task, regardless of the number of mini-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from panelcast.models.passes import Arrays
from panelcast.models.samples import TargetStats
from panelcast.spec import SEED

# Each forward pass returns the layer's output and a backward function, which takes the output gradient,
# records the layer's weight gradients, and returns the input gradient.
_BackwardFn = Callable[[np.ndarray, Arrays], np.ndarray | None]

_LAYERS = ("lstm1", "lstm2", "dense", "output")
_ADAM_BETAS = (0.9, 0.999)
# Small enough for a batch's gate activations to fit in the CPU cache.
_FORWARD_BATCH_SIZE = 48
ROWS_PER_SHARD = 100_000


def _split_by_gate(weights: np.ndarray) -> np.ndarray:
    return weights.reshape(len(weights), 4, weights.shape[1] // 4).swapaxes(0, 1)


def _lstm_forward(
    params: Arrays, layer: str, x: np.ndarray
) -> tuple[np.ndarray, _BackwardFn]:
    """Return all hidden states for time-major ``x``, and the backward function.

    The gates are ordered input, forget, output, candidate. Each gate's values are contiguous in memory
    and updated in place. No input gradient is computed for the first layer.
    """
    kernel = _split_by_gate(params[f"{layer}.kernel"])
    recurrent = _split_by_gate(params[f"{layer}.recurrent"]).copy()
    steps, batch_size, n_inputs = x.shape
    units = kernel.shape[2]
    x_flat = x.reshape(steps * batch_size, n_inputs)
    gates = x[:, None] @ kernel
    gates += params[f"{layer}.bias"].reshape(4, 1, units).repeat(batch_size, axis=1)
    hidden, cell, cell_tanh = np.empty((3, steps, batch_size, units), x.dtype)
    for t, gate in enumerate(gates):
        if t:
            gate += hidden[t - 1] @ recurrent
        sigmoids = gate[:3]
        sigmoids *= 0.5
        np.tanh(gate, out=gate)
        sigmoids *= 0.5
        sigmoids += 0.5
        np.multiply(gate[0], gate[3], out=cell[t])
        if t:
            cell[t] += gate[1] * cell[t - 1]
        np.multiply(gate[2], np.tanh(cell[t], out=cell_tanh[t]), out=hidden[t])

    def backward(d_out: np.ndarray, grads: Arrays) -> np.ndarray | None:
        d_gates = np.empty((steps, batch_size, 4, units), x.dtype)
        recurrent_transposed = recurrent.swapaxes(1, 2).copy()
        d_hidden = d_out[-1]
        d_cell = np.zeros_like(cell[0])
        for t in reversed(range(steps)):
            input_gate, forget_gate, output_gate, candidate = gate = gates[t]
            d_cell += d_hidden * (output_gate - hidden[t] * cell_tanh[t])
            d_gate = 1 - gate
            d_gate[:2] *= gate[:2]
            d_gate[0] *= d_cell * candidate
            d_gate[1] *= d_cell * cell[t - 1] if t else 0
            d_gate[2] *= d_hidden * hidden[t]
            d_gate[3] *= d_cell * input_gate * (1 + candidate)
            d_gates[t] = d_gate.swapaxes(0, 1)
            if t:
                d_hidden = (d_gate @ recurrent_transposed).sum(axis=0) + d_out[t - 1]
                d_cell *= forget_gate
        d_gates_flat = d_gates.reshape(steps * batch_size, -1)
        grads[f"{layer}.kernel"] = x_flat.T @ d_gates_flat
        grads[f"{layer}.recurrent"] = (
            hidden[:-1].reshape(-1, units).T @ d_gates_flat[batch_size:]
        )
        grads[f"{layer}.bias"] = d_gates_flat.sum(axis=0)
        return (
            None
            if layer == _LAYERS[0]
            else (d_gates_flat @ params[f"{layer}.kernel"].T).reshape(x.shape)
        )

    return hidden, backward


def _dense_forward(
    params: Arrays, layer: str, x: np.ndarray
) -> tuple[np.ndarray, _BackwardFn]:
    def backward(d_out: np.ndarray, grads: Arrays) -> np.ndarray:
        grads[f"{layer}.kernel"], grads[f"{layer}.bias"] = x.T @ d_out, d_out.sum(
            axis=0
        )
        return d_out @ params[f"{layer}.kernel"].T

    return x @ params[f"{layer}.kernel"] + params[f"{layer}.bias"], backward


def _network_forward(
    params: Arrays, x: np.ndarray, masks: Sequence
) -> tuple[np.ndarray, Callable[[np.ndarray], Arrays]]:
    """Return the forecasts under three dropout masks, and a function mapping their gradient to weight gradients."""
    lstm1, lstm1_backward = _lstm_forward(
        params, "lstm1", np.ascontiguousarray(x.swapaxes(0, 1))
    )
    lstm2, lstm2_backward = _lstm_forward(params, "lstm2", lstm1 * masks[0])
    dense, dense_backward = _dense_forward(params, "dense", lstm2[-1] * masks[1])
    activation_mask = (dense > 0).astype(x.dtype) * masks[2]
    output, output_backward = _dense_forward(params, "output", dense * activation_mask)

    def backward(d_output: np.ndarray) -> Arrays:
        grads: Arrays = {}
        d_lstm2 = np.zeros_like(lstm2)
        d_lstm2[-1] = (
            dense_backward(output_backward(d_output, grads) * activation_mask, grads)
            * masks[1]
        )
        lstm1_backward(lstm2_backward(d_lstm2, grads) * masks[0], grads)
        return grads

    return output, backward


def predict(params: Arrays, x: np.ndarray) -> np.ndarray:
    """Return forecasts for standardised windows, with dropout disabled."""
    batches = np.split(
        x.astype(params["output.bias"].dtype),
        range(_FORWARD_BATCH_SIZE, len(x), _FORWARD_BATCH_SIZE),
    )
    return np.concatenate(
        [_network_forward(params, batch, (1.0, 1.0, 1.0))[0] for batch in batches]
    ).astype(float)


@dataclass(frozen=True)
class RecurrentLearner:
    """Minimises mean absolute error plus an L2 penalty on the hidden layers' input weights.

    Each target's samples are split into ``shards`` partitions, regardless of sample count. More shards mean
    fewer steps per shard but a less noisy average, so the learning rate is scaled by ``sqrt(shards)``,
    up to a factor of four. It is halved after every ``plateau`` consecutive rounds without improvement.
    """

    kind = "recurrent"

    units: tuple[int, int, int] = (128, 64, 128)
    dropout: tuple[float, float, float] = (0.3, 0.3, 0.2)
    penalty: float = 1e-4
    shards: int = 4
    batch_size: int = 32
    learning_rate: float = 1e-3
    min_learning_rate: float = 1e-5
    weight_decay: float = 1e-5
    plateau: int = 3

    def start(self, stats: TargetStats) -> Arrays:
        rng, params = np.random.default_rng(SEED), {}
        sizes = (len(stats.inputs), *self.units, stats.horizon)
        for layer, n_in, n_out in zip(_LAYERS, sizes, sizes[1:]):
            bias = np.zeros(n_out)
            if layer.startswith("lstm"):
                bias = np.repeat([0.0, 1.0, 0.0, 0.0], n_out)
                params[f"{layer}.recurrent"] = np.linalg.qr(
                    rng.normal(size=(len(bias), n_out))
                ).Q.T
            params[f"{layer}.kernel"] = rng.uniform(-1, 1, (n_in, len(bias))) * np.sqrt(
                6 / (n_in + len(bias))
            )
            params[f"{layer}.bias"] = bias
        moments = {
            f"{kind}:{name}": 0 * value
            for kind in ("mean", "square")
            for name, value in params.items()
        }
        state = (
            params
            | moments
            | {"steps": 0, "rate": self.learning_rate * min(self.shards**0.5, 4)}
        )
        return {
            name: np.array(value, np.float32, order="C")
            for name, value in state.items()
        }

    def gradients(
        self, params: Arrays, x: np.ndarray, y: np.ndarray, rng: np.random.Generator
    ) -> Arrays:
        """Compute the gradients of the objective on one mini-batch."""
        shapes = (
            (x.shape[1], len(x), self.units[0]),
            (len(x), self.units[1]),
            (len(x), self.units[2]),
        )
        masks = [
            (rng.random(shape) >= p) * (x.dtype.type(1) / (1 - p))
            for shape, p in zip(shapes, self.dropout)
        ]
        output, backward = _network_forward(params, x, masks)
        grads = backward(np.sign(output - y) / y.size)
        for layer in _LAYERS[:-1]:
            grads[f"{layer}.kernel"] += 2 * self.penalty * params[f"{layer}.kernel"]
        return grads

    def gather(
        self, state: Arrays, sums: Arrays | None, x: np.ndarray, y: np.ndarray
    ) -> Arrays:
        """Continue training on ``x, y`` and return the task's state, weighted by its sample count for averaging."""
        n_seen = float(sums["n"]) if sums else 0.0
        local_state = {
            name: sums[name] / n_seen if sums else value.copy()
            for name, value in state.items()
        }
        rng = np.random.default_rng([SEED, round(float(local_state["steps"])), len(x)])
        for batch in np.array_split(
            rng.permutation(len(x)), -(-len(x) // self.batch_size)
        ):
            self._step(
                local_state,
                self.gradients(
                    local_state,
                    x[batch].astype(np.float32),
                    y[batch].astype(np.float32),
                    rng,
                ),
            )
        return {
            name: value * (n_seen + len(x)) for name, value in local_state.items()
        } | {"n": np.array(n_seen + len(x))}

    def _step(self, state: Arrays, grads: Arrays) -> None:
        state["steps"] = state["steps"] + 1
        rate, (beta1, beta2) = float(state["rate"]), _ADAM_BETAS
        bias_corrected_rate = (
            rate
            * (1 - beta2 ** float(state["steps"])) ** 0.5
            / (1 - beta1 ** float(state["steps"]))
        )
        for name, grad in grads.items():
            weights = state[name]
            first_moment = state[f"mean:{name}"]
            second_moment = state[f"square:{name}"]
            grad *= 1 - beta1
            first_moment *= beta1
            first_moment += grad
            grad *= grad
            grad *= (1 - beta2) / (1 - beta1) ** 2
            second_moment *= beta2
            second_moment += grad
            delta = np.sqrt(second_moment, out=grad)
            delta += 1e-7
            np.divide(first_moment, delta, out=delta)
            delta *= bias_corrected_rate
            delta += rate * self.weight_decay * weights
            weights -= delta

    def update(self, state: Arrays, sums: Arrays, losses: Sequence[float]) -> Arrays:
        rounds_since_best = len(losses) - 1 - int(np.argmin(losses)) if losses else 0
        rate = (
            state["rate"] / 2
            if rounds_since_best and rounds_since_best % self.plateau == 0
            else state["rate"]
        )
        averaged = {name: np.asarray(sums[name] / float(sums["n"])) for name in state}
        return averaged | {
            "rate": np.array(max(rate, self.min_learning_rate), np.float32)
        }

    def params(self, state: Arrays) -> Arrays:
        return {
            name: value for name, value in state.items() if name.startswith(_LAYERS)
        }


def compute_shard_count(stats: Mapping[str, TargetStats]) -> int:
    """Return a shard count that keeps the work per task in a training round bounded as the panel grows."""
    return max(
        RecurrentLearner.shards,
        *(-(-target_stats.n_rows // ROWS_PER_SHARD) for target_stats in stats.values()),
    )
