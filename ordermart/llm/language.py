"""Language identification with a bidirectional gated recurrent network.

The network reads bytes: ASCII letters in lower case, other ASCII as blanks.
Texts are cut into windows; in each, one recurrent layer runs forwards and one
backwards, and a softmax over both states labels every position.  A document's
probabilities are the mean over all its positions.  A layer keeps a state h;
at each byte an update gate z mixes it with a candidate n:

    (z, n) = tanh(W[byte] + h U),  z = (z + 1) / 2,  h = n + z (h - n)

Training is backpropagation through time in numpy on a bounded sample of
labelled rows; prediction runs in Arrow UDFs over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import row_blocks, text_bytes
from ordermart.llm.sampling import sample_per_label

UNDETERMINED = "und"
#: Positions in a window and states in a direction.
WINDOW, STATES = 64, 8
#: Windows run through the network at once, and bytes of text cut at once.
ROWS, BLOCK = 2048, 1 << 20

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[65:91] += 32
_CLASS[[c for c in range(128) if not chr(c).isalpha()]] = 32


@dataclass
class Network:
    """Weights; ``byte`` and ``state`` hold both directions, each with columns
    for the update gate and for the candidate state."""

    labels: list[str]
    byte: np.ndarray    # 512 x 2*STATES, the backward direction from row 256
    state: np.ndarray   # 2 x STATES x 2*STATES
    out: np.ndarray     # 2 x labels x STATES
    bias: np.ndarray    # labels

    def arrays(self) -> list[np.ndarray]:
        return [self.byte, self.state, self.out, self.bias]


def new_network(labels: list[str], seed: int = 7) -> Network:
    rng = np.random.default_rng(seed)

    def draw(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return Network(labels, draw(0.3, 512, 2 * STATES), draw(STATES ** -0.5, 2, STATES, 2 * STATES),
                   draw(0.3, 2, len(labels), STATES), np.zeros(len(labels), np.float32))


def run_layers(net: Network, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States after and activations at every step (time x 2 x rows x ...), and
    the rows of ``byte`` used.  ``x`` is rows x time; the backward direction
    is in its own order, last byte first."""
    rows, steps = x.shape
    used = np.stack([x.T, x.T[::-1]], 1).astype(np.intp)
    used[:, 1] += 256
    states = np.zeros((steps + 1, 2, rows, STATES), np.float32)
    active = np.empty((steps, 2, rows, 2 * STATES), np.float32)
    for t in range(steps):
        now, h, new = active[t], states[t], states[t + 1]
        np.take(net.byte, used[t], axis=0, out=now, mode="clip")
        now += np.matmul(h, net.state)
        np.tanh(now, out=now)
        gate = now[..., :STATES] * np.float32(0.5)
        gate += np.float32(0.5)
        np.subtract(h, now[..., STATES:], out=new)
        new *= gate
        new += now[..., STATES:]
    return states, active, used


def position_probabilities(net: Network, states: np.ndarray) -> np.ndarray:
    """Label probabilities at every position, time x labels x rows."""
    forward, backward = states[1:, 0], states[:0:-1, 1]
    p = np.matmul(net.out[0], forward.transpose(0, 2, 1))
    p += np.matmul(net.out[1], backward.transpose(0, 2, 1))
    p += net.bias[:, None]
    p -= p.max(1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(1, keepdims=True)
    return p


def gradients(net: Network, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean position loss by backpropagation through time."""
    states, active, used = run_layers(net, x)
    steps, rows = len(active), len(x)
    d = position_probabilities(net, states)
    d[:, y, np.arange(rows)] -= 1
    d /= rows * steps
    seen = np.stack([states[1:, 0], states[:0:-1, 1]])
    d_out = np.einsum("tlr,dtrh->dlh", d, seen, optimize=True)
    d_states = np.stack([np.matmul(d.transpose(0, 2, 1), net.out[0]),
                         np.matmul(d.transpose(0, 2, 1), net.out[1])[::-1]], 1)
    d_active, back = np.empty_like(active), np.zeros_like(states[0])
    for t in range(steps - 1, -1, -1):
        now, h = active[t], states[t]
        gate, new = (now[..., :STATES] + 1) / 2, now[..., STATES:]
        total = d_states[t] + back
        d_active[t, ..., :STATES] = total * (h - new) / 2
        d_active[t, ..., STATES:] = total * (1 - gate)
        d_active[t] *= 1 - now * now
        back = total * gate + np.matmul(d_active[t], net.state.transpose(0, 2, 1))
    d_state = np.einsum("tdrh,tdrk->dhk", states[:-1], d_active, optimize=True)
    flat, hit = d_active.reshape(-1, 2 * STATES), used.ravel()
    d_byte = np.stack([np.bincount(hit, flat[:, k], 512) for k in range(2 * STATES)], 1)
    return [d_byte, d_state, d_out, d.sum((0, 2))]


def train(net: Network, x: np.ndarray, y: np.ndarray, rounds: int = 200, batch: int = 192,
          rate: float = 0.02, seed: int = 7) -> Network:
    """Adam on random batches, with a falling step size.  Labels are drawn
    equally often, however many windows each has."""
    rng = np.random.default_rng(seed)
    weights = net.arrays()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rows_of = [np.flatnonzero(y == k) for k in np.unique(y)]
    for i in range(1, rounds + 1):
        rows = np.concatenate([rng.choice(r, -(-batch // len(rows_of))) for r in rows_of])
        grads = gradients(net, x[rows], y[rows])
        step = rate * (1 - i / (rounds + 1)) * np.sqrt(1 - 0.99 ** i) / (1 - 0.9 ** i)
        for w, g, m, s in zip(weights, grads, mean, square):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (step * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return net


def to_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the simplified texts (rows x WINDOW, filled up with zeros),
    the row each belongs to, and the number of bytes each really has."""
    length = np.diff(offsets)
    count = -(-length // WINDOW)
    owner = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
    real = np.minimum(length[owner] - nth * WINDOW, WINDOW)
    simple = np.concatenate([_CLASS[data], np.zeros(WINDOW, np.uint8)])
    windows = simple[(offsets[owner] + nth * WINDOW)[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= real[:, None]] = 0
    return windows, owner, real


def pooled_probabilities(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean label probabilities over all positions of each row."""
    total = np.zeros((len(offsets) - 1, len(net.labels)))
    windows, owner, real = to_windows(data, offsets)
    for i in range(0, len(windows), ROWS):
        states, _, _ = run_layers(net, windows[i:i + ROWS])
        prob = position_probabilities(net, states)
        prob *= (np.arange(WINDOW)[:, None] < real[i:i + ROWS])[:, None]
        np.add.at(total, owner[i:i + ROWS], prob.sum(0).T)
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def fit_languages(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                  per_label: int = 2500, rounds: int = 200) -> Network | None:
    """Train on one random stretch of each of about ``per_label`` documents of
    every label; only these stretches (200 characters each) reach the driver.
    None if no row has both a label and letters."""
    at = F.pmod(F.xxhash64(F.lit("stretch"), F.col(key)), F.greatest(F.length(text) - 199, F.lit(1)))
    rows = (sample_per_label(docs.where(F.col(text).rlike(r"\p{L}")), label, key, per_label)
            .select(F.col(label).alias("label"),
                    F.col(text).substr((at + 1).cast("int"), F.lit(200)).alias("piece")).toPandas())
    if rows.empty:
        return None
    rows = rows.sort_values(["label", "piece"], ignore_index=True)
    labels = sorted(rows["label"].unique())
    data, offsets = text_bytes(pa.array(rows["piece"], pa.string()))
    windows, owner, real = to_windows(data, offsets)
    full = real >= min(WINDOW, real.max()) // 2
    y = np.searchsorted(labels, rows["label"].to_numpy(dtype=object)[owner])
    return train(new_network(labels), windows[full], y[full], rounds)


def language_column(text: str, net: Network | None) -> Column:
    """struct(lang, score) of a text column: the likeliest learned label and
    its pooled probability, over the whole text.  NULL, a text without any
    letter, or a network that learned nothing gives ``und`` with score 0."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        parts = [pooled_probabilities(net, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                 for a, b in row_blocks(offsets, BLOCK)]
        prob = np.concatenate(parts) if parts else np.zeros((0, len(net.labels)))
        best = pa.array(prob.argmax(1), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(net.labels, pa.string()).take(best), pa.array(np.minimum(prob.max(1), 1.0))],
            names=["lang", "score"])

    # A filter on the result would otherwise run the network a second time.
    once = predict.asNondeterministic()
    return F.when(F.col(text).rlike(r"\p{L}"), once(text)).otherwise(unknown)
