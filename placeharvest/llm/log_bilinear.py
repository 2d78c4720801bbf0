"""NumPy implementation of a log-bilinear language model over token ids, for use inside tasks.

The predicted vector is the position-weighted sum of the context token embeddings. An output's
score is the dot product of that vector with the output's embedding, plus its log prior.

The softmax is factored by class: it predicts the class, then the token within the class, so exact
normalisation takes two small matrix products. Ids are ordered by frequency and class ``c`` holds
the ids from ``c * c`` up to ``(c + 1) ** 2``. Training avoids normalisation by using
noise-contrastive estimation, which learns to distinguish the true output from noise samples.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from placeharvest.llm import batches

RARE, END = 0, 1

_NOISE_SAMPLES = 2
_NOISE_TABLE_SIZE = 1 << 16
_STEP_TOKENS = 1024
_LEARNING_RATE = 0.25
_BLOCK_SCORES = 1 << 16
_SCORE_LIMIT = 60.0


@dataclass(frozen=True)
class LogBilinear:
    """Model state. ``weights`` stacks output (token, then class), input and position embeddings.

    ``priors`` holds each token's probability within its class, followed by the class probabilities.
    ``squares`` is the AdaGrad accumulator: each row's running sum of squared gradients.
    """

    classes: np.ndarray
    priors: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context_size: int, embedding_dim: int, seed: int
    ):
        """Initialise a model that predicts the unigram distribution of ``counts`` in any context."""
        classes = np.sqrt(np.arange(len(counts))).astype(np.int16)
        class_counts = np.bincount(classes, counts)
        priors = np.concatenate(
            [counts / class_counts[classes], class_counts / counts.sum()]
        )
        inputs = np.random.default_rng(seed).normal(
            0, 0.1, (len(counts), embedding_dim)
        )
        parts = [
            np.zeros((len(priors), embedding_dim)),
            inputs,
            np.ones((context_size, embedding_dim)),
        ]
        weights = np.concatenate(parts, dtype=np.float32)
        return cls(classes, priors, weights, np.full(len(weights), 0.1))

    def copy(self) -> "LogBilinear":
        return replace(self, weights=self.weights.copy(), squares=self.squares.copy())

    @property
    def position_rows(self) -> np.ndarray:
        return np.arange(len(self.priors) + len(self.classes), len(self.weights))

    def input_rows(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the row indices of each token's context, nearest first, padded with END."""
        positions = np.arange(len(ids)) - np.repeat(offsets[:-1], np.diff(offsets))
        lags = range(1, len(self.position_rows) + 1)
        context_ids = [
            np.where(positions >= lag, np.roll(ids, lag), END) for lag in lags
        ]
        return np.stack(context_ids) + len(self.priors)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability given the preceding tokens in its text."""
        inputs = self.weights.take(self.input_rows(ids, offsets), axis=0)
        predicted = np.einsum("cnd,cd->nd", inputs, self.weights[self.position_rows])
        classes = self.classes[ids]
        log_probs = self._log_softmax(
            predicted, slice(len(self.classes), len(self.priors)), classes
        )
        by_class = np.argsort(classes, kind="stable")
        bounds = batches.sizes_to_offsets(np.bincount(classes))
        for c in np.flatnonzero(np.diff(bounds)):
            indices = by_class[bounds[c] : bounds[c + 1]]
            members = slice(c * c, min((c + 1) ** 2, len(self.classes)))
            class_predicted = predicted.take(indices, axis=0)
            log_probs[indices] += self._log_softmax(
                class_predicted, members, ids[indices] - members.start
            )
        return log_probs

    def _log_softmax(
        self, predicted: np.ndarray, outputs: slice, targets: np.ndarray
    ) -> np.ndarray:
        embeddings = self.weights[outputs]
        priors = self.priors[outputs].astype(np.float32)
        ratios = np.empty(len(predicted))
        block_size = _BLOCK_SCORES // len(priors)
        max_squared_norms = (
            np.einsum("nd,nd->n", rows, rows).max() for rows in (predicted, embeddings)
        )
        may_overflow = math.prod(max_squared_norms) > _SCORE_LIMIT**2
        for start in range(0, len(predicted), block_size):
            block = slice(start, start + block_size)
            scores = predicted[block] @ embeddings.T
            np.exp(
                scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT) if may_overflow else scores,
                out=scores,
            )
            ratios[block] = scores[np.arange(len(scores)), targets[block]]
            ratios[block] /= scores @ priors
        return np.log(ratios * priors[targets])


class Trainer:
    """Trains a private copy of a model using noise-contrastive estimation and AdaGrad."""

    def __init__(self, model: LogBilinear, rng: np.random.Generator) -> None:
        self.model, self._random = model.copy(), rng
        self._places = np.zeros(len(model.weights), np.intp)

        # Sample classes by frequency, and their tokens uniformly since they are similarly frequent.
        self._class_sizes = np.bincount(model.classes)
        slots = np.ceil(model.priors[len(model.classes) :] * _NOISE_TABLE_SIZE).astype(
            int
        )
        self._class_draws = np.repeat(np.arange(len(slots), dtype=np.int32), slots)
        noise_probs = np.concatenate(
            [1 / self._class_sizes[model.classes], slots / slots.sum()]
        )
        self._prior_log_odds = np.log(
            model.priors / (_NOISE_SAMPLES * noise_probs)
        ).astype(np.float32)

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train on each token once, in shuffled mini-batches."""
        inputs = self.model.input_rows(ids, offsets)
        order = self._random.permutation(len(ids))
        for start in range(0, len(ids), _STEP_TOKENS):
            batch_indices = order[start : start + _STEP_TOKENS]
            self._step(ids[batch_indices], inputs[:, batch_indices])

    def _contrasted(self, ids: np.ndarray) -> np.ndarray:
        """Return output row indices for the true tokens, their classes, and noise samples of both."""
        classes = self.model.classes[ids].astype(int)
        vocab_size = len(self.model.classes)
        uniform = self._random.random((2, _NOISE_SAMPLES, len(ids)))
        noise_tokens = classes * classes + (
            uniform[0] * self._class_sizes[classes]
        ).astype(int)
        noise_classes = self._class_draws[
            (uniform[1] * len(self._class_draws)).astype(int)
        ]
        return np.vstack(
            [ids, vocab_size + classes, noise_tokens, vocab_size + noise_classes]
        )

    def _step(self, ids: np.ndarray, input_rows: np.ndarray) -> None:
        weights = self.model.weights
        position_rows = self.model.position_rows
        output_rows = self._contrasted(ids)
        inputs = weights.take(input_rows, axis=0)
        outputs = weights.take(output_rows, axis=0)
        predicted = np.einsum("cnd,cd->nd", inputs, weights[position_rows])
        log_odds = (
            np.einsum("ond,nd->on", outputs, predicted)
            + self._prior_log_odds[output_rows]
        )
        errors = -0.5 - 0.5 * np.tanh(log_odds / 2)
        errors[:2] += 1
        predicted_grad = np.einsum("on,ond->nd", errors, outputs)
        self._ascend(output_rows, np.einsum("on,nd->ond", errors, predicted))
        self._ascend(
            input_rows, np.einsum("cd,nd->cnd", weights[position_rows], predicted_grad)
        )
        self._ascend(position_rows, np.einsum("cnd,nd->cd", inputs, predicted_grad))

    def _ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        rows, inverse = self._distinct(rows.ravel())
        width = gradients.shape[-1]
        summed = np.zeros((len(rows), width), np.float32)
        # Scatter-add cost is per element, so view float pairs as complex to halve the count.
        view_dtype = np.float32 if width % 2 else np.complex64
        totals = summed.view(view_dtype)
        flat_indices = (
            np.arange(totals.size).reshape(totals.shape).take(inverse, axis=0)
        )
        np.add.at(
            totals.ravel(), flat_indices.ravel(), gradients.ravel().view(view_dtype)
        )
        squared_grads = (
            self.model.squares.take(rows)
            + np.einsum("rd,rd->r", summed, summed) / width
        )
        self.model.squares[rows] = squared_grads
        summed *= (_LEARNING_RATE / np.sqrt(squared_grads, dtype=np.float32))[:, None]
        summed += self.model.weights.take(rows, axis=0)
        row_dtype = f"V{summed.strides[0]}"
        self.model.weights.view(row_dtype).put(rows, summed.view(row_dtype))

    def _distinct(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct rows and their inverse indices, without sorting."""
        indices = np.arange(len(rows))
        self._places[rows] = indices
        distinct = rows.take(np.flatnonzero(self._places.take(rows) == indices))
        self._places[distinct] = indices[: len(distinct)]
        return distinct, self._places.take(rows)
