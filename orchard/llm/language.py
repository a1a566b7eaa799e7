"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and gives every position
probabilities of the languages; a document gets their mean over all of its positions. It
is trained here, by backpropagation through time in numpy. Arrays hold one column per
sequence, so that every step works on long rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.llm.hashing import slices, text_buffer

#: Bytes in a sequence; a text is cut into sequences, the last filled up with spaces.
SEQUENCE = 128
#: Sequences that are read at once.
WIDTH = 2048
#: The least probability at which a text counts as being in no language, and the least bytes
#: that it must have, as names and numbers can fill a shorter one.
SURE, LEAST_BYTES = 0.7, 300


@dataclass
class Network:
    """Weights: for each direction ``inputs`` (3h x 256) and ``states`` (3h x h), for reset
    gate, update gate and candidate; ``outputs`` (languages x 2h) and ``bias``."""

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.bias]


def new_network(languages: list[str], size: int, seed: int = 7) -> Network:
    draw = np.random.default_rng(seed).normal
    return Network(
        languages, draw(0, 0.3, (2, 3 * size, 256)).astype(np.float32),
        draw(0, size**-0.5, (2, 3 * size, size)).astype(np.float32),
        draw(0, 0.1, (len(languages), 2 * size)).astype(np.float32), np.zeros((len(languages), 1), np.float32))


def _read(inputs: np.ndarray, states: np.ndarray, text: np.ndarray, kept: list | None = None) -> np.ndarray:
    """The states (steps x h x sequences) of one direction over ``text`` (steps x sequences).

    ``kept`` gets what the way back needs.
    """
    size, width = states.shape[1], text.shape[1]
    out = np.empty((len(text), size, width), np.float32)
    state = np.zeros((size, width), np.float32)
    given, own = np.empty((2, 3 * size, width), np.float32)
    for i, symbols in enumerate(text):
        np.take(inputs, symbols, axis=1, out=given, mode="clip")
        np.matmul(states, state, out=own)
        gates, candidate = given[:2 * size], given[2 * size:]
        gates += own[:2 * size]
        np.tanh(gates, out=gates)  # (tanh(x) + 1) / 2 is the logistic function of 2x
        gates += 1
        gates *= 0.5
        reset, update = gates[:size], gates[size:]
        if kept is not None:
            kept.append([state, reset.copy(), update.copy(), None, own[2 * size:].copy()])
        reset *= own[2 * size:]
        candidate += reset
        np.tanh(candidate, out=candidate)
        if kept is not None:
            kept[-1][3] = candidate.copy()
        candidate -= state
        candidate *= update
        state = np.add(state, candidate, out=out[i])
    return out


def _probabilities(net: Network, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Probabilities (steps x languages x sequences) from the states of both directions."""
    size = ahead.shape[1]
    scores = net.outputs[:, :size] @ ahead
    scores += net.outputs[:, size:] @ back
    scores += net.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def position_probabilities(net: Network, text: np.ndarray) -> np.ndarray:
    """Probabilities of every language at every position of ``text`` (steps x sequences)."""
    ahead = _read(net.inputs[0], net.states[0], text)
    back = _read(net.inputs[1], net.states[1], text[::-1])[::-1]
    return _probabilities(net, ahead, back)


def gradients(net: Network, text: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions, and its gradients by backpropagation through time."""
    kept: tuple[list, list] = ([], [])
    ahead = _read(net.inputs[0], net.states[0], text, kept[0])
    back = _read(net.inputs[1], net.states[1], text[::-1], kept[1])
    error = _probabilities(net, ahead, back[::-1])
    count = text.size
    columns = np.arange(text.shape[1])
    loss = -float(np.log(error[:, labels, columns] + 1e-9).mean())
    error[:, labels, columns] -= 1
    error /= count
    size = ahead.shape[1]
    both = np.concatenate([ahead, back[::-1]], axis=1)
    outputs = np.einsum("tln,tsn->ls", error, both, optimize=True)
    bias = error.sum(axis=(0, 2))[:, None]
    inputs, states = np.zeros_like(net.inputs), np.zeros_like(net.states)
    for way in (0, 1):
        from_output = net.outputs[:, way * size:(way + 1) * size].T @ error
        order = text if way == 0 else text[::-1]
        from_output = from_output if way == 0 else from_output[::-1]
        carried = np.zeros_like(from_output[0])
        for i in range(len(text) - 1, -1, -1):
            state, reset, update, candidate, own = kept[way][i]
            carried = carried + from_output[i]
            by_candidate = carried * update * (1 - candidate**2)
            by_update = carried * (candidate - state) * 2 * update * (1 - update)
            by_reset = by_candidate * own * 2 * reset * (1 - reset)
            given = np.concatenate([by_reset, by_update, by_candidate])
            own_error = np.concatenate([by_reset, by_update, by_candidate * reset])
            states[way] += own_error @ state.T
            for row, values in zip(inputs[way], given):
                row += np.bincount(order[i], values, 256)
            carried = carried * (1 - update) + net.states[way].T @ own_error
    return loss, [inputs, states, outputs, bias]


def train(texts: list[bytes], labels: list[str], size: int = 6, updates: int = 240, batch: int = 256,
          steps: int = 64, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit a network to labelled texts, of which windows of ``steps`` bytes are taken (Adam).

    Few texts are read more often, so that the number of ``updates`` is the same.
    """
    languages = sorted(set(labels))
    net = new_network(languages, size, seed)
    data = np.concatenate([np.frombuffer(t.ljust(steps)[:len(t) // steps * steps or steps], np.uint8)
                           .reshape(-1, steps) for t in texts])
    counts = [max(1, len(t) // steps) for t in texts]
    target = np.repeat([languages.index(x) for x in labels], counts)
    draw = np.random.default_rng(seed)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in net.weights()]
    turn = 0
    while turn < updates:
        order = draw.permutation(len(data))
        for at in range(0, min(len(data), batch * (updates - turn)), batch):
            rows = order[at:at + batch]
            turn += 1
            _, found = gradients(net, data[rows].T.astype(np.intp), target[rows])
            norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in found))))
            pace = rate * (1 - turn / (updates + 1))
            for weight, gradient, (mean, square) in zip(net.weights(), found, moments):
                mean += 0.1 * (gradient / norm - mean)
                square += 0.01 * ((gradient / norm)**2 - square)
                weight -= pace * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return net


def document_probabilities(net: Network, texts: pa.Array) -> np.ndarray:
    """Mean probabilities over all bytes of each text (texts x languages); zeros if empty."""
    data, offsets = text_buffer(texts)
    lengths = np.diff(offsets)
    pieces = -(-lengths // SEQUENCE)
    owners = np.repeat(np.arange(len(lengths)), pieces)
    within = np.arange(len(owners)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[owners] + within * SEQUENCE
    sizes = np.minimum(SEQUENCE, offsets[owners + 1] - starts)
    totals = np.zeros((len(lengths), len(net.languages)))
    steps = np.arange(SEQUENCE)[:, None]
    for at in range(0, len(owners), WIDTH):
        cut = slice(at, at + WIDTH)
        valid = steps < sizes[cut]
        text = np.where(valid, data[np.minimum(starts[cut] + steps, len(data) - 1)], 32).astype(np.intp)
        found = position_probabilities(net, text)
        np.add.at(totals, owners[cut], np.einsum("tln,tn->nl", found, valid.astype(np.float32)))
    return totals / np.maximum(lengths, 1)[:, None]


def fit(labelled: DataFrame, sample: int = 4000, window: int = 192) -> Network | None:
    """Train on a window of each of ``sample`` labelled documents, chosen by a hash of doc_id.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null are left out. The bound
    holds for what reaches the driver, however many documents there are. Returns None
    if no row is left.
    """
    texts, labels = _windows(labelled, sample, window)
    return train(texts, labels) if texts else None


def fit_with_noise(labelled: DataFrame, sample: int = 4000, window: int = 192) -> tuple[Network, float] | None:
    """A network that also knows text in no language, ``und``, and how sure of that it must be.

    It is trained like that of ``fit``, on three quarters of the windows and on noise. The
    rest is held out: none of it gets a higher probability of ``und`` than the one returned,
    which is ``SURE`` at least, and 1 if nothing could be held out.
    """
    texts, labels = _windows(labelled, sample, window)
    if not texts:
        return None
    held_out = [t for t in texts[3::4] if len(t) >= window * 3 // 4]
    del texts[3::4], labels[3::4]
    made_up = noise([t.decode(errors="replace") for t in texts[::3]])
    net = train(texts + made_up, labels + ["und"] * len(made_up))
    if not held_out:
        return net, 1.0
    found = document_probabilities(net, pa.array(held_out, pa.binary()))[:, net.languages.index("und")]
    return net, max(SURE, float(found.max()))


def noise(texts: list[str], seed: int = 7) -> list[bytes]:
    """Text in no language, as long as ``texts``: their own characters in random order, or
    random ones from a few of ASCII, from a short range of it, or from one of another script."""
    draw = np.random.default_rng(seed)
    out = []
    for i, text in enumerate(texts):
        size = int(draw.integers(8, 64))
        first = int(draw.integers(33, 127 - size) if i % 4 == 1 else draw.integers(0x370, 0xD000))
        codes = draw.choice(np.arange(33, 127), size, replace=False) if i % 4 == 2 else range(first, first + size)
        characters = [chr(c) for c in codes] + [" "] * int(draw.integers(0, size // 4 + 1))
        out.append("".join(draw.choice(characters, len(text)) if i % 4 else draw.permutation(list(text))))
    return [t.encode() for t in out]


def _windows(labelled: DataFrame, sample: int, window: int) -> tuple[list[bytes], list[str]]:
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - window, F.lit(1)))
    labelled = labelled.where("doc_id is not null and lang is not null")
    share = 2 * sample / max(1, labelled.count())  # else every task would send a whole sample
    rows = (labelled.where(F.xxhash64("doc_id") < int(min(share, 1) * (2**64 - 2) - 2**63)).where("text is not null")
            .select(F.xxhash64("doc_id").alias("place"), "doc_id", "lang",
                    F.substring("text", place.cast("int") + 1, F.lit(window)).cast("binary").alias("text"))
            .orderBy("place", "doc_id", "lang", "text").limit(sample).collect())
    return [bytes(r["text"]) for r in rows], [r["lang"] for r in rows]


def identified(docs: DataFrame, net: Network | None, keep: list[str]) -> DataFrame:
    """The language of every document, read from its text alone.

    The whole text is read. Returns ``row``, a struct of the columns ``keep``, ``lang_pred``,
    and ``score``, the mean probability of the predicted language. A text that is null or
    has no letter gets ``und`` and 0, and so do all texts without a network.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("binary").alias("body"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("known"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                known = part.column(2).to_numpy(zero_copy_only=False)
                languages, scores = np.full(len(known), "und", object), np.zeros(len(known))
                if net is not None and known.any():
                    found = document_probabilities(net, part.column(1))
                    languages = np.where(known, np.array(net.languages, object)[found.argmax(axis=1)], "und")
                    scores = np.where(known, np.minimum(found.max(axis=1), 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(languages, pa.string()), pa.array(scores)],
                    ["row", "lang_pred", "score"])

    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(label, schema)
