"""A GRU language model over a fixed symbol vocabulary that runs inside Spark tasks.

The output layer is a class-factored softmax: one softmax predicts the next symbol's class, and
another the symbol within that class. Symbol s belongs to class s // class_size. Every text ends
with `END_SYMBOL`, which is also the first input of the next text and resets the hidden state.
"""

from collections.abc import Iterator

import numpy as np

from basketlab.llm.support.tasks import lengths_to_offsets, runs

END_SYMBOL = 0
SCORING_WINDOW = 8192
ADAM_BETAS = (0.9, 0.99)
ADAM_EPSILON = 1e-6


class Gru:
    """A GRU model whose weights are named views into a single parameter vector, `flat`."""

    def __init__(
        self, classes: int, class_size: int, hidden: int, flat: np.ndarray | None = None
    ):
        self.shape = (classes, class_size, hidden)
        shapes = [
            (classes * class_size, hidden),
            (3, hidden, hidden),
            (3, hidden, hidden),
            (3, 1, hidden),
            (classes, hidden),
            (classes, 1),
            (classes, class_size, hidden),
            (classes, class_size, 1),
        ]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.flat = np.zeros(ends[-1], np.float32) if flat is None else flat
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.class_bias,
            self.to_member,
            self.member_bias,
        ) = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, ends), shapes)
        )

    def __reduce__(self) -> tuple:
        return type(self), (*self.shape, self.flat)

    @classmethod
    def from_unigrams(cls, unigram_probs: np.ndarray, hidden: int, seed: int) -> "Gru":
        """Create an untrained model that predicts `unigram_probs`, which has one row per class."""
        model = cls(*unigram_probs.shape, hidden)
        rng = np.random.default_rng(seed)
        model.embedding[:] = rng.normal(0, 0.5, model.embedding.shape)
        for weights in (model.from_input, model.from_state):
            weights[:] = rng.normal(0, 0.5 / np.sqrt(hidden), weights.shape)
        model.class_bias[:, 0] = np.log(unigram_probs.sum(axis=1))
        model.member_bias[:, :, 0] = np.log(unigram_probs)
        return model

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each text concatenated in `symbols`.

        Each text is one sequence in the batch, and its hidden state carries across windows until
        the text ends. Windows grow longer as shorter texts finish.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        inputs = np.roll(symbols, 1)
        totals = np.zeros(len(order))
        state = np.zeros((len(order), self.shape[2]), self.flat.dtype)
        offset = 0
        while num_active := np.count_nonzero(lengths > offset):
            window = max(SCORING_WINDOW // num_active, 1)
            steps = np.arange(offset, min(offset + window, lengths[0]))[:, None]
            mask = steps < lengths[:num_active]
            positions = np.where(mask, starts[:num_active] + steps, 0)
            states = Recurrence(self, inputs[positions], state[:num_active]).states
            log_probs = Prediction(self, states, symbols[positions]).logs()
            totals[order[:num_active]] += (log_probs.reshape(mask.shape) * mask).sum(
                0, np.float64
            )
            state, offset = states[-1], offset + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean loss gradient and final hidden state for one (steps, batch) window."""
        grads = Gru(*self.shape, np.zeros_like(self.flat))
        recurrence = Recurrence(self, inputs, state)
        d_states = Prediction(self, recurrence.states, targets).backward(grads)
        recurrence.backward(d_states.reshape(recurrence.states.shape), grads)
        return grads.flat / targets.size, recurrence.states[-1]


class Recurrence:
    """Forward pass over a window. Stores the hidden `states` and activations for backprop."""

    def __init__(self, model: Gru, inputs: np.ndarray, state: np.ndarray):
        self._model = model
        self._inputs = inputs
        self._trace = []
        self._embedded = model.embedding.take(inputs, axis=0)
        self._carried = (inputs != END_SYMBOL).astype(state.dtype)[:, :, None]
        self.states = np.empty_like(self._embedded)
        input_projections = self._embedded[:, None] @ model.from_input
        input_projections += model.gate_bias
        for step, x_proj in enumerate(input_projections):
            h_prev = state * self._carried[step]
            h_proj = h_prev @ model.from_state
            gates = np.tanh((x_proj[:2] + h_proj[:2]) * 0.5) * 0.5 + 0.5
            h_cand = np.tanh(x_proj[2] + gates[1] * h_proj[2])
            state = np.add(h_cand, gates[0] * (h_prev - h_cand), out=self.states[step])
            self._trace.append((h_prev, gates, h_proj[2], h_cand))

    def backward(self, d_states: np.ndarray, grads: Gru) -> None:
        """Backpropagate `d_states` into `grads`, truncating at the start of the window."""
        model, hidden = self._model, d_states.shape[2]
        w_state_t, w_input_t = (
            w.mT.copy() for w in (model.from_state, model.from_input)
        )
        d_inputs, d_h_prev = np.empty_like(d_states), 0
        d_proj = np.empty((3, *d_states.shape[1:]), d_states.dtype)
        ones = np.ones((1, d_states.shape[1]), d_states.dtype)
        for step, (h_prev, (update, reset), h_proj, h_cand) in reversed(
            list(enumerate(self._trace))
        ):
            d_h = d_states[step] + d_h_prev
            d_direct = d_h * update
            d_h_cand = d_h - d_direct
            np.multiply(d_h_cand, 1 - h_cand * h_cand, out=d_proj[2])
            np.multiply(d_h_cand * update, h_prev - h_cand, out=d_proj[0])
            d_h_proj = d_proj[2] * reset
            np.multiply(d_h_proj * h_proj, 1 - reset, out=d_proj[1])
            grads.from_input += self._embedded[step].T @ d_proj
            grads.gate_bias += ones @ d_proj
            (d_proj @ w_input_t).sum(axis=0, out=d_inputs[step])
            d_proj[2] = d_h_proj
            grads.from_state += h_prev.T @ d_proj
            d_h_prev = (d_direct + (d_proj @ w_state_t).sum(axis=0)) * self._carried[
                step
            ]
        flat_indices = self._inputs.astype(np.int64)[:, :, None] * hidden + np.arange(
            hidden
        )
        d_embedding = np.bincount(
            flat_indices.ravel(), d_inputs.ravel(), grads.embedding.size
        )
        grads.embedding += d_embedding.reshape(-1, hidden)


class Prediction:
    """Class-factored softmax over a window. Targets are sorted so each class is contiguous."""

    def __init__(self, model: Gru, states: np.ndarray, targets: np.ndarray):
        self._model = model
        self._order = np.argsort(targets.ravel(), kind="stable")
        self._states = states.reshape(targets.size, -1).take(self._order, axis=0)
        classes, members = np.divmod(targets.ravel()[self._order], model.shape[1])
        self._slices = [
            (classes[i], slice(i, i + size)) for i, size in zip(*runs(classes))
        ]
        logits = np.empty((model.shape[1], targets.size), states.dtype)
        for class_id, span in self._slices:
            scores = model.to_member[class_id] @ self._states[span].T
            np.add(scores, model.member_bias[class_id], out=logits[:, span])
        self._class = Softmax(
            model.to_class @ self._states.T + model.class_bias, classes
        )
        self._member = Softmax(logits, members)

    def logs(self) -> np.ndarray:
        """Return the log-probability of each target."""
        return self._unsorted(self._class.logs() + self._member.logs())

    def backward(self, grads: Gru) -> np.ndarray:
        """Write the output layer gradients to `grads` and return the hidden state gradients."""
        d_class_logits = self._class.errors()
        d_member_logits = self._member.errors()
        grads.to_class += d_class_logits @ self._states
        grads.class_bias += d_class_logits.sum(axis=1, keepdims=True)
        d_states = d_class_logits.T @ self._model.to_class
        for class_id, span in self._slices:
            grads.to_member[class_id] = d_member_logits[:, span] @ self._states[span]
            grads.member_bias[class_id] = d_member_logits[:, span].sum(
                axis=1, keepdims=True
            )
            d_states[span] += (
                d_member_logits[:, span].T @ self._model.to_member[class_id]
            )
        return self._unsorted(d_states)

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        restored = np.empty_like(values)
        restored[self._order] = values
        return restored


class Softmax:
    """Column-wise softmax with one target row per column. Overwrites `logits` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        logits -= logits.max(axis=0)
        self._right = (targets, np.arange(len(targets)))
        self._right_logits = logits[self._right]
        self._powers = np.exp(logits, out=logits)
        self._sums = self._powers.sum(axis=0)

    def logs(self) -> np.ndarray:
        """Return the log-probability of each target."""
        return self._right_logits - np.log(self._sums)

    def errors(self) -> np.ndarray:
        """Return the gradient of the summed cross-entropy loss with respect to the logits."""
        d_logits = self._powers / self._sums
        d_logits[self._right] -= 1
        return d_logits


def train(
    model: Gru, streams: Iterator[np.ndarray], window: int, batch_size: int, lr: float
) -> int:
    """Train `model` in place with Adam on streams of whole texts and return the symbol count.

    Each stream is split into at most `batch_size` sequences of equal length, padded by wrapping
    around. The hidden state carries along each sequence, while backpropagation is truncated every
    `window` steps.
    """
    moment1 = np.zeros_like(model.flat)
    moment2 = np.zeros_like(model.flat)
    beta1, beta2 = ADAM_BETAS
    num_updates = num_symbols = 0
    for stream in streams:
        num_sequences = min(batch_size, -(-len(stream) // window**2))
        shape = (num_sequences, -(-len(stream) // num_sequences))
        inputs, targets = (
            np.resize(s, shape).T.copy() for s in (np.roll(stream, 1), stream)
        )
        state = np.zeros((num_sequences, model.shape[2]), model.flat.dtype)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            grads, state = model.gradient(inputs[steps], targets[steps], state)
            num_updates += 1
            moment1 += (1 - beta1) * (grads - moment1)
            moment2 += (1 - beta2) * (grads * grads + ADAM_EPSILON**2 - moment2)
            step_size = lr * (1 - beta2**num_updates) ** 0.5 / (1 - beta1**num_updates)
            model.flat -= step_size * moment1 / np.sqrt(moment2)
        num_symbols += len(stream)
    return num_symbols
