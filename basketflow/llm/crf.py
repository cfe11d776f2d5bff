"""A small linear-chain conditional random field in numpy.

Every word has one active feature of each group; a label's score for a word is
the sum of its weights for them, and neighbouring labels add a transition score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """``emission`` is features x labels, ``transition`` labels x labels."""

    emission: np.ndarray
    transition: np.ndarray

    def gains(self) -> np.ndarray:
        """The most that each feature can speak for each label against the first one,
        and below that (last row) what a word's neighbours can.

        If these add up to less than nothing for every word and label of a sequence,
        all its words have the first label.
        """
        changes = self.transition - self.transition[0, 0]
        neighbours = np.maximum(changes.max(axis=0), 0) + np.maximum(changes[:, 0], 0)
        return np.vstack([self.emission - self.emission[:, :1], neighbours])[:, 1:]

    def decode(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best label of every word by Viterbi.

        ``words`` holds the features (words x groups) of all sequences, one after
        the other, and ``lengths`` their numbers of words.  Sequences advance
        together, the longest first, so that each step is one numpy operation over
        those that still have a word.
        """
        scores = np.zeros((len(words), len(self.transition)))
        for column in words.T:
            scores += self.emission[column]
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), "left")
        # Best label before each word, for every label of the word.
        back = np.zeros(scores.shape, np.int8)
        for step in range(1, longest):
            at = starts[: active[step]] + step
            # Labels of the word x labels before it.
            through = scores[at - 1][:, None, :] + self.transition.T
            back[at] = through.argmax(axis=2)
            scores[at] += through.max(axis=2)
        best = scores.argmax(axis=1)
        for step in range(longest - 1, 0, -1):
            at = starts[: active[step]] + step
            best[at - 1] = back[at, best[at]]
        return best


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def train(
    examples: list[tuple[np.ndarray, list[int]]],
    features: int,
    labels: int,
    rounds: int = 120,
    rate: float = 0.5,
    penalty: float = 0.05,
) -> ChainModel:
    """Fits the weights to labelled sequences: gradient ascent on the penalised
    likelihood, with expected counts from the forward-backward recursion."""
    longest = max(len(truth) for _, truth in examples)
    active = np.zeros((len(examples), longest, features))
    truth = np.zeros((len(examples), longest, labels))
    for row, (words, names) in enumerate(examples):
        steps = np.arange(len(names))
        active[row, steps[:, None], words] = 1
        truth[row, steps, names] = 1
    held = truth.any(axis=2)[:, :, None]
    follows = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    emission, transition = np.zeros((features, labels)), np.zeros((labels, labels))
    squares = [np.full_like(emission, 1e-6), np.full_like(transition, 1e-6)]
    for _ in range(rounds):
        scores = active @ emission
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for i in range(1, longest):
            on = _log_sum(ahead[:, i - 1, :, None] + transition, 1) + scores[:, i]
            ahead[:, i] = np.where(held[:, i], on, ahead[:, i - 1])
        for i in range(longest - 2, -1, -1):
            on = _log_sum(transition + (scores[:, i + 1] + behind[:, i + 1])[:, None, :], 2)
            behind[:, i] = np.where(held[:, i + 1], on, 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        gain = truth - np.exp(ahead + behind - total) * held
        pairs = ahead[:, :-1, :, None] + transition + (scores + behind)[:, 1:, None, :] - total[..., None]
        expected = np.where(held[:, 1:, :, None], np.exp(np.minimum(pairs, 0)), 0).sum(axis=(0, 1))
        ups = (np.tensordot(active, gain, ((0, 1), (0, 1))) - penalty * emission, follows - expected - penalty * transition)
        for weights, up, seen in zip((emission, transition), ups, squares):
            seen += up**2
            weights += rate * up / np.sqrt(seen)
    return ChainModel(emission, transition)
