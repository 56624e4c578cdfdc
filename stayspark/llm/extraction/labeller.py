"""A bidirectional LSTM that classifies each block of a page as main text or boilerplate.

Each block is represented by its tag path embedding, the mean embedding of its hashed words and a
few structural features. The forward and backward LSTMs give each prediction full-page context: a
short line between two paragraphs is main text, while the same line after the last comment is not.
Pages are batched as packed sequences, longest first, so no padding is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stayspark.llm.adam import Adam, sigmoid
from stayspark.llm.batches import lengths_to_offsets
from stayspark.llm.extraction.blocks import LANDMARK_BITS, TOKEN_BITS, Block, Path
from stayspark.llm.hashing import RollingHasher
from stayspark.llm.words import spaced_words

WORD_BUCKETS = 4096
WORD_SIZE = 4
EMBEDDING_SIZE = 32
STATE_SIZE = 24

_CONTENT_BITS = TOKEN_BITS["article"] | TOKEN_BITS["main"] | TOKEN_BITS[".content"]
# Encode paths per token and per category, so that rare landmarks share weights with common ones.
_PATH_MASKS = np.array(
    [*TOKEN_BITS.values(), _CONTENT_BITS, LANDMARK_BITS & ~_CONTENT_BITS], np.uint64
)
_PATH_INPUTS = len(Path._fields) * len(_PATH_MASKS)
_SHAPE_INPUTS = 6
_DIRECTIONS = ("forward", "backward")
_WORD_DROPOUT = 0.5
# Pseudocount for the mean word embedding, so that one word cannot outweigh a short block's path.
_WORD_SMOOTHING = 8
_WEIGHT_DECAY = 1e-4
# Decay the cell state at each step to keep it within the training range on very long pages.
_RETENTION = 0.95

Weights = dict[str, np.ndarray]


class Inputs(NamedTuple):
    """Block features for a batch of pages, concatenated in page order."""

    dense: np.ndarray  # path bits and structural features per block
    words: np.ndarray  # hash bucket of each word
    word_counts: np.ndarray  # per block, at least 1
    page_lengths: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]], hasher: RollingHasher) -> "Inputs":
        blocks = [block for page in pages for block in page]
        words = spaced_words(
            [block.text.encode(errors="replace") for block in blocks], hasher
        )
        word_counts = np.diff(words.offsets)
        paths = np.array([block.path for block in blocks], np.uint64).reshape(-1, 3, 1)
        path_bits = (paths & _PATH_MASKS) > 0
        page_lengths = np.array([len(page) for page in pages], np.int64)
        has_content_hint = [
            any(block.path.ancestors & _CONTENT_BITS for block in page)
            for page in pages
        ]
        features = [
            path_bits.reshape(-1, _PATH_INPUTS),
            np.log(np.minimum(word_counts, 200)) / 2 - 1,
            [block.link_share for block in blocks],
            [block.text[-1] in ".!?。" for block in blocks],
            [min(block.distance, 6) / 2 - 1.5 for block in blocks],
            np.repeat(has_content_hint, page_lengths),
            np.ones(len(blocks)),
        ]
        return cls(
            np.column_stack(features).astype(np.float32),
            (words.hashes % WORD_BUCKETS).astype(np.int16),
            word_counts,
            page_lengths,
        )

    @classmethod
    def joined(cls, batches: Sequence["Inputs"]) -> "Inputs":
        return cls(*(np.concatenate(arrays) for arrays in zip(*batches)))

    def steps(self, direction: str) -> list[np.ndarray]:
        """Return the block indices for each time step, one per page that has not yet ended."""
        order = np.argsort(-self.page_lengths, kind="stable")
        lengths = self.page_lengths[order]
        offsets = lengths_to_offsets(self.page_lengths)[order]
        batch_sizes = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0))
        ).tolist()
        if direction == "forward":
            return [offsets[:size] + step for step, size in enumerate(batch_sizes)]
        return [
            offsets[:size] + lengths[:size] - 1 - step
            for step, size in enumerate(batch_sizes)
        ]


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize small random weights, with a positive forget gate bias."""
    shapes = {
        "dense": (_PATH_INPUTS + _SHAPE_INPUTS, EMBEDDING_SIZE),
        "words": (WORD_BUCKETS, WORD_SIZE),
        "word_mix": (WORD_SIZE, EMBEDDING_SIZE),
        "output": (EMBEDDING_SIZE + 2 * STATE_SIZE,),
    }
    weights = {}
    for direction in _DIRECTIONS:
        shapes[f"{direction}_input"] = (EMBEDDING_SIZE, 4 * STATE_SIZE)
        shapes[f"{direction}_state"] = (STATE_SIZE, 4 * STATE_SIZE)
        weights[f"{direction}_bias"] = np.repeat([0, 2, 0, 0], STATE_SIZE)
    weights |= {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


class ForwardPass:
    """A forward pass over a batch of pages. Positive ``logits`` indicate main text."""

    def __init__(
        self, weights: Weights, inputs: Inputs, word_scale: np.ndarray | float = 1
    ) -> None:
        self._weights, self._inputs = weights, inputs
        word_scale = word_scale / (inputs.word_counts + _WORD_SMOOTHING)
        self._word_scale = word_scale[:, None].astype(inputs.dense.dtype)
        word_vectors = weights["words"].take(inputs.words, axis=0)
        block_sums = np.add.reduceat(
            word_vectors, lengths_to_offsets(inputs.word_counts)[:-1]
        )
        self._words = block_sums * self._word_scale
        preactivation = (
            inputs.dense @ weights["dense"] + self._words @ weights["word_mix"]
        )
        self._embedded = np.tanh(preactivation)
        self._readings = [
            _LSTMPass(
                self._embedded @ weights[f"{direction}_input"]
                + weights[f"{direction}_bias"],
                weights[f"{direction}_state"],
                inputs.steps(direction),
            )
            for direction in _DIRECTIONS
        ]
        self._features = np.hstack(
            [self._embedded, *(lstm.states for lstm in self._readings)]
        )
        self.logits = self._features @ weights["output"]

    def gradients(self, grad_logits: np.ndarray) -> Weights:
        """Backpropagate the loss gradient from the logits to all weights."""
        weights, inputs = self._weights, self._inputs
        gradients = {"output": self._features.T @ grad_logits}
        grad_embedded, *grad_lstms = np.hsplit(
            np.outer(grad_logits, weights["output"]),
            [EMBEDDING_SIZE, EMBEDDING_SIZE + STATE_SIZE],
        )
        for direction, lstm, grad_states in zip(
            _DIRECTIONS, self._readings, grad_lstms
        ):
            grad_gates = lstm.back_through_time(grad_states)
            gradients[f"{direction}_input"] = self._embedded.T @ grad_gates
            gradients[f"{direction}_state"] = lstm.states_before.T @ grad_gates
            gradients[f"{direction}_bias"] = grad_gates.sum(axis=0)
            grad_embedded = grad_embedded + grad_gates @ weights[f"{direction}_input"].T
        grad_preactivation = grad_embedded * (1 - self._embedded**2)
        grad_mean = grad_preactivation @ weights["word_mix"].T
        grad_words = np.repeat(grad_mean * self._word_scale, inputs.word_counts, axis=0)
        grad_buckets = [
            np.bincount(inputs.words, column, WORD_BUCKETS) for column in grad_words.T
        ]
        return gradients | {
            "dense": inputs.dense.T @ grad_preactivation,
            "word_mix": self._words.T @ grad_preactivation,
            "words": np.column_stack(grad_buckets),
        }


class _LSTMPass:
    """A unidirectional LSTM pass. The gate order is input, forget, output, candidate."""

    def __init__(
        self, gate_inputs: np.ndarray, recurrent: np.ndarray, steps: list[np.ndarray]
    ) -> None:
        self._recurrent = recurrent
        self._steps = steps
        self._gates = gate_inputs
        self.states, self.states_before, self._cells, self._cells_before = np.zeros(
            (4, len(gate_inputs), STATE_SIZE), gate_inputs.dtype
        )
        state = cell = np.zeros(
            (len(steps[0]) if steps else 0, STATE_SIZE), gate_inputs.dtype
        )
        for indices in steps:
            state = state[: len(indices)]
            cell = cell[: len(indices)]
            self.states_before[indices], self._cells_before[indices] = state, cell
            self._gates[indices] = gates = sigmoid(
                gate_inputs[indices] + state @ recurrent
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            self._cells[indices] = cell = (
                _RETENTION * forget_gate * cell + input_gate * (2 * candidate - 1)
            )
            self.states[indices] = state = output_gate * np.tanh(cell)

    def back_through_time(self, grad_states: np.ndarray) -> np.ndarray:
        """Backpropagate hidden state gradients through time to the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = _split_gates(self._gates)
        tanh_cells = np.tanh(self._cells)
        dstate_dcell = output_gate * (1 - tanh_cells**2)
        grad_gates = np.hstack(
            [
                2 * candidate - 1,
                _RETENTION * self._cells_before,
                tanh_cells,
                2 * input_gate,
            ]
        )
        grad_gates *= self._gates * (1 - self._gates)
        grad_next_state, grad_next_cell = np.zeros(
            (2, len(self._steps[0]), STATE_SIZE), grad_gates.dtype
        )
        for indices in reversed(self._steps):
            batch_size = len(indices)
            grad_state = grad_states[indices] + grad_next_state[:batch_size]
            grad_cell = grad_state * dstate_dcell[indices] + grad_next_cell[:batch_size]
            grad_gates[indices] = grad_step = grad_gates[indices] * np.concatenate(
                [grad_cell, grad_cell, grad_state, grad_cell], 1
            )
            grad_next_state[:batch_size] = grad_step @ self._recurrent.T
            grad_next_cell[:batch_size] = _RETENTION * forget_gate[indices] * grad_cell
        return grad_gates


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(-1, 4, STATE_SIZE).swapaxes(0, 1)


def fit(
    examples: Sequence[tuple[Sequence[Block], Sequence[bool]]],
    num_steps: int,
    batch_size: int,
    seed: int,
) -> Weights:
    """Train on pages with per-block labels, minimizing cross-entropy over random mini-batches."""
    rng = np.random.default_rng(seed)
    hasher = RollingHasher()
    encoded = [Inputs.of([blocks], hasher) for blocks, _ in examples]
    weights = init_weights(rng)
    optimizer = Adam(weights)
    for step in range(num_steps):
        indices = rng.integers(len(examples), size=batch_size)
        labels = np.concatenate([examples[i][1] for i in indices])
        # Per-block word dropout prevents the model from memorizing the training text.
        word_scale = (rng.random(len(labels)) > _WORD_DROPOUT).astype(np.float32)
        forward = ForwardPass(
            weights, Inputs.joined([encoded[i] for i in indices]), word_scale
        )
        gradients = forward.gradients((sigmoid(forward.logits) - labels) / len(labels))
        gradients = {
            name: gradients[name] + _WEIGHT_DECAY * weights[name] for name in weights
        }
        optimizer.step(gradients, 0.02 * (1 - step / num_steps))
    return weights
