"""A bidirectional gated recurrent network over bytes, in numpy.

Texts are cut into windows of fixed length. Every position of a window gets a label from the
states of a forward and a backward network. Arrays have the batch as last axis, so each
step works on long contiguous rows.
"""

from __future__ import annotations

import numpy as np

WINDOW = 96
HIDDEN = 8
PAD = 256  # fills the end of a text's last window and leaves the state as it is


def new_network(labels: int, seed: int = 7) -> dict[str, np.ndarray]:
    """Random weights: per direction the gates' byte tables (update, reset, candidate) and recurrent matrix."""
    draw = np.random.default_rng(seed)
    net = {"out": draw.normal(0, 0.3, (labels, 2 * HIDDEN)), "bias": np.zeros((labels, 1))}
    for side in ("ahead", "back"):
        net[f"{side}_byte"] = draw.normal(0, 0.3, (3 * HIDDEN, PAD + 1))
        net[f"{side}_state"] = draw.normal(0, 0.3, (3 * HIDDEN, HIDDEN))
    return {name: value.astype(np.float32) for name, value in net.items()}


def run_direction(net: dict, side: str, symbols: np.ndarray, states: np.ndarray, keep: list | None = None) -> None:
    """Fill ``states`` (time, hidden, batch) from ``symbols`` (time, batch); ``keep`` collects what training needs.

    The update and reset gates are sigmoids, computed as (1 + tanh(x / 2)) / 2.
    """
    table, matrix = net[f"{side}_byte"].copy(), net[f"{side}_state"].copy()
    table[:HIDDEN, PAD] = 40.0
    table[: 2 * HIDDEN] *= 0.5
    matrix[: 2 * HIDDEN] *= 0.5
    steps, batch = symbols.shape
    given, recurrent = np.empty((2, 3 * HIDDEN, batch), states.dtype)
    state = np.zeros((HIDDEN, batch), states.dtype)
    for t in range(steps) if side == "ahead" else range(steps - 1, -1, -1):
        table.take(symbols[t], axis=1, out=given, mode="clip")
        np.matmul(matrix, state, out=recurrent)
        gates = given[: 2 * HIDDEN]
        gates += recurrent[: 2 * HIDDEN]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset, candidate = given[:HIDDEN], given[HIDDEN : 2 * HIDDEN], given[2 * HIDDEN :]
        candidate += reset * recurrent[2 * HIDDEN :]
        np.tanh(candidate, out=candidate)
        if keep is not None:
            keep.append((t, state, *given.reshape(3, HIDDEN, batch).copy(), recurrent[2 * HIDDEN :].copy()))
        following = states[t]
        np.subtract(state, candidate, out=following)
        following *= update
        following += candidate
        state = following


def run_both(net: dict, symbols: np.ndarray, kept: dict | None = None) -> np.ndarray:
    """States of both directions (time, 2 * hidden, batch)."""
    symbols = symbols.astype(np.intp)
    states = np.empty((symbols.shape[0], 2 * HIDDEN, symbols.shape[1]), net["out"].dtype)
    for side, part in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
        run_direction(net, side, symbols, states[:, part], kept[side] if kept else None)
    return states


def label_positions(net: dict, symbols: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
    """Label probabilities (time, labels, batch) of every position."""
    if states is None:
        states = run_both(net, symbols)
    scores = net["out"] @ states + net["bias"]
    np.exp(scores - scores.max(1, keepdims=True), out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def gradients(net: dict, symbols: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy of all positions and its gradient, by backpropagation through time."""
    kept: dict[str, list] = {"ahead": [], "back": []}
    states = run_both(net, symbols, kept)
    probabilities = label_positions(net, symbols, states)
    real = symbols != PAD
    rows = np.arange(len(labels))
    loss = -np.log(probabilities[:, labels, rows] + 1e-9)[real].mean()
    wrong = probabilities
    wrong[:, labels, rows] -= 1
    wrong *= real[:, None, :] / real.sum()
    found = {"out": np.einsum("tlb,thb->lh", wrong, states, optimize=True), "bias": wrong.sum((0, 2))[:, None]}
    of_states = net["out"].T @ wrong
    for side, part in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
        matrix = net[f"{side}_state"]
        of_given, of_matrix = np.empty((*symbols.shape, 3 * HIDDEN), matrix.dtype), np.zeros_like(matrix)
        passed = np.zeros((HIDDEN, len(labels)), np.float32)
        for t, before, update, reset, candidate, recurrent in reversed(kept[side]):
            passed = passed + of_states[t, part]
            of_candidate = passed * (1 - update) * (1 - candidate**2)
            of_update = passed * (before - candidate) * update * (1 - update)
            of_reset = of_candidate * recurrent * reset * (1 - reset)
            given = np.concatenate([of_update, of_reset, of_candidate])
            inner = np.concatenate([of_update, of_reset, of_candidate * reset])
            of_given[t] = given.T
            of_matrix += inner @ before.T
            passed = passed * update + matrix.T @ inner
        found |= {f"{side}_byte": sum_by_symbol(symbols, of_given).T, f"{side}_state": of_matrix}
    return float(loss), found


def sum_by_symbol(symbols: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` (time, batch, width) per symbol; the pad symbol has no weights to learn."""
    order = np.argsort(symbols, axis=None, kind="stable")
    ordered = symbols.reshape(-1)[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    sums = np.zeros((PAD + 1, values.shape[-1]), values.dtype)
    sums[ordered[first]] = np.add.reduceat(values.reshape(len(order), -1)[order], first)
    sums[PAD] = 0
    return sums


def train(symbols: np.ndarray, labels: np.ndarray, count: int, steps: int = 400, batch: int = 160, seed: int = 7) -> dict:
    """Fit a network to windows (time, n) with one label each, every label drawn equally often."""
    net, draw = new_network(count, seed), np.random.default_rng(seed)
    members = [np.flatnonzero(labels == label) for label in range(count)]
    mean, square = ({name: np.zeros_like(value) for name, value in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = np.concatenate([draw.choice(own, -(-batch // count)) for own in members])
        _, found = gradients(net, symbols[:, chosen], labels[chosen])
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, slope in found.items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope**2 - square[name])
            net[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return net


def windows_per_text(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return -(-(ends - starts) // WINDOW)


def windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int = 0, count: int | None = None) -> np.ndarray:
    """Symbols (time, n) of the texts ``data[start:end]`` cut into windows, from the ``first`` window on."""
    last_of_text = np.cumsum(windows_per_text(starts, ends))
    total = int(last_of_text[-1]) if len(last_of_text) else 0
    number = np.arange(first, total if count is None else min(total, first + count))
    text = np.searchsorted(last_of_text, number, side="right")
    within = number - np.concatenate([[0], last_of_text])[text]
    at = (starts[text] + within * WINDOW)[None, :] + np.arange(WINDOW)[:, None]
    symbols = np.full(at.shape, PAD, np.int16)
    real = at < ends[text]
    symbols[real] = data[at[real]]
    return symbols


def pool_documents(net: dict, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at_once: int = 2048) -> np.ndarray:
    """Mean label probabilities (text, label) over every position of non-empty texts."""
    per_text = windows_per_text(starts, ends)
    sums = np.zeros((int(per_text.sum()), len(net["bias"])))
    for first in range(0, len(sums), at_once):
        symbols = windows(data, starts, ends, first, at_once)
        probabilities = label_positions(net, symbols)
        sums[first : first + at_once] = np.einsum("tlb,tb->bl", probabilities, (symbols != PAD).astype(np.float32))
    return np.add.reduceat(sums, np.cumsum(per_text) - per_text) / (ends - starts)[:, None]
