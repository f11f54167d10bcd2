"""Language identification with a bidirectional gated recurrent network over bytes.

The text is cut into short chunks of bytes. Two small recurrent layers read each chunk forwards and backwards,
every position gets a probability for each language, and their mean is the document's. The network is trained
with backpropagation through time in numpy on a bounded sample of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.frames import hashed_sample

#: Bytes in a chunk, and the units of each direction.
CHUNK, UNITS = 64, 8
#: Chunks read at once, which bounds memory.
BLOCK = 2048
#: Documents of each language to train on, at most.
SAMPLE = 600
#: The answer for texts without a letter.
UNKNOWN = "und"


@dataclass
class Network:
    """`inputs`: for each direction a table of 3 gates' inputs by byte; `states`: their recurrent weights."""

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def squash(x: np.ndarray) -> np.ndarray:
    """`x` squeezed into (-1, 1); shaped like the hyperbolic tangent but several times cheaper."""
    return x / (1 + np.abs(x))


def slope(squashed: np.ndarray) -> np.ndarray:
    """Derivative of `squash` where its value is `squashed`."""
    return (1 - np.abs(squashed)) ** 2


def read_chunks(net: Network, chunks: np.ndarray, way: int, trace: list | None = None) -> np.ndarray:
    """States (time, unit, chunk) of direction `way` over `chunks` (time, chunk); `trace` gets each step's gates."""
    times = range(len(chunks)) if way == 0 else range(len(chunks) - 1, -1, -1)
    state = np.zeros((UNITS, chunks.shape[1]), np.float32)
    states = np.empty((len(chunks), UNITS, chunks.shape[1]), np.float32)
    for t in times:
        given, carried = net.inputs[way].take(chunks[t], axis=1), net.states[way] @ state
        gates = 0.5 + 0.5 * squash(given[: 2 * UNITS] + carried[: 2 * UNITS])
        update, reset = gates[:UNITS], gates[UNITS:]
        inner = carried[2 * UNITS :] + net.bias[way]
        new = squash(given[2 * UNITS :] + reset * inner)
        if trace is not None:
            trace.append((t, state, update, reset, inner, new))
        state = new + update * (state - new)
        states[t] = state
    return states


def label_positions(net: Network, chunks: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, tuple]:
    """Probabilities (time, language, chunk) and the states of both directions that they come from."""
    forth, back = (read_chunks(net, chunks, way, traces[way]) for way in (0, 1))
    likely = np.empty((len(chunks), len(net.languages), chunks.shape[1]), np.float32)
    for t in range(len(chunks)):
        # States lie in (-1, 1), so these are bounded and need no shift before exp.
        raw = np.exp(net.out[:, :UNITS] @ forth[t] + net.out[:, UNITS:] @ back[t] + net.out_bias)
        np.divide(raw, raw.sum(axis=0), out=likely[t])
    return likely, (forth, back)


def gradients(net: Network, chunks: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    traces: tuple[list, list] = ([], [])
    error, states = label_positions(net, chunks, traces)
    error[:, labels, np.arange(len(labels))] -= 1
    error /= chunks.size
    grad = {k: np.zeros_like(getattr(net, k)) for k in ("inputs", "states", "bias", "out", "out_bias")}
    grad["out"] = np.concatenate([np.tensordot(error, x, ((0, 2), (0, 2))) for x in states], axis=1)
    grad["out_bias"] = error.sum(axis=(0, 2))[:, None]
    from_out = net.out.T @ error
    for way in (0, 1):
        back, given = np.zeros_like(states[way][0]), np.empty((len(chunks), 3 * UNITS, chunks.shape[1]), np.float32)
        for t, before, update, reset, inner, new in reversed(traces[way]):
            back = back + from_out[t, way * UNITS : (way + 1) * UNITS]
            d_new = back * (1 - update) * slope(new)
            d_update = back * (before - new) * 0.5 * slope(2 * update - 1)
            d_reset = d_new * inner * 0.5 * slope(2 * reset - 1)
            d_inner = d_new * reset
            d_carried = np.concatenate([d_update, d_reset, d_inner])
            given[t] = np.concatenate([d_update, d_reset, d_new])
            grad["states"][way] += d_carried @ before.T
            grad["bias"][way] += d_inner.sum(axis=1, keepdims=True)
            back = back * update + net.states[way].T @ d_carried
        cell = chunks[:, None].astype(int) + 256 * np.arange(3 * UNITS)[:, None]
        grad["inputs"][way] = np.bincount(cell.ravel(), given.ravel(), 768 * UNITS).reshape(-1, 256)
    return grad


def chunked(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of `texts` in chunks (one a row, padded with 0), and the number of chunks of each text."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    counts = np.array([-(-len(d) // CHUNK) for d in data], int)
    padded = b"".join(d.ljust(n * CHUNK, b"\0") for d, n in zip(data, counts, strict=True))
    return np.frombuffer(padded, np.uint8).reshape(-1, CHUNK), counts


def train(texts: list[str], languages: list[str], steps: int = 900, batch: int = 192, seed: int = 3) -> Network:
    """A network for the languages named, trained with Adam on random chunks, each language equally often."""
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    by_name = [chunked([t for t, x in zip(texts, languages, strict=True) if x == name])[0] for name in names]
    names, by_name = zip(*[(n, c) for n, c in zip(names, by_name, strict=True) if len(c)] or [((), ())], strict=True)
    shape = {"inputs": (2, 3 * UNITS, 256), "states": (2, 3 * UNITS, UNITS), "bias": (2, UNITS, 1),
             "out": (len(names), 2 * UNITS), "out_bias": (len(names), 1)}
    net = Network(list(names), **{k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shape.items()})
    if len(names) < 2:
        return net
    mean, square = ({k: np.zeros(s, np.float32) for k, s in shape.items()} for _ in range(2))
    for step in range(1, steps + 1):
        labels = rng.integers(0, len(names), batch)
        chunks = np.stack([by_name[k][rng.integers(len(by_name[k]))] for k in labels], axis=1)
        rate = 0.02 * (1 - step / (steps + 1))
        for k, g in gradients(net, chunks, labels).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            getattr(net, k)[...] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return net


def identify(net: Network, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and probability of each text, from the mean over all its positions."""
    known = [t if t and any(map(str.isalpha, t)) else "" for t in texts]
    if not net.languages:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    chunks, counts = chunked(known)
    total = np.empty((len(chunks), len(net.languages)))
    for at in range(0, len(chunks), BLOCK):
        block = np.ascontiguousarray(chunks[at : at + BLOCK].T)
        total[at : at + BLOCK] = np.einsum("tlc,tc->cl", label_positions(net, block)[0], (block > 0).astype(np.float32))
    ends = np.cumsum(counts)
    sums = np.vstack([np.zeros(total.shape[1]), np.cumsum(total, axis=0)])
    sums = sums[ends] - sums[ends - counts]
    shares = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
    best = shares.argmax(axis=1)
    names = [net.languages[k] if n else UNKNOWN for k, n in zip(best, counts, strict=True)]
    return names, [float(s[k]) if n else 0.0 for s, k, n in zip(shares, best, counts, strict=True)]


def language_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> Network:
    """A network trained on at most SAMPLE documents of each language, those with the lowest hash of their id."""
    known = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    rows = hashed_sample(known, language_column, id_column, SAMPLE).select(text_column, language_column).toPandas()
    return train(rows[text_column].tolist(), rows[language_column].tolist())


def language(text: Column, net: Network) -> Column:
    """A struct of `language` and `score` (0 to 1) for each text, from all its bytes.

    `und` with score 0 where the text is NULL or has no letter.
    """

    @F.pandas_udf("language string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for at in range(0, len(texts), 256):
            found = identify(net, texts.iloc[at : at + 256].tolist())
            names += found[0]
            scores += found[1]
        return pd.DataFrame({"language": names, "score": scores})

    return identified(text)
