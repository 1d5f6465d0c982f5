"""A linear-chain conditional random field whose two states are boilerplate (0) and content (1)."""

from dataclasses import dataclass

import numpy as np

from dosetally.llm.fitting import minimise

_CHAIN_LINES = 32


@dataclass(frozen=True)
class LineCrf:
    """A CRF that scores ``features @ weights`` per content line and ``transitions[a, b]`` per state transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, line_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the content lines in each text, using Viterbi decoding.

        Text ``t`` spans the rows ``features[line_offsets[t]:line_offsets[t + 1]]``.
        """
        scores = (features @ self.weights).tolist()
        offsets = line_offsets.tolist()
        return np.array(
            [
                state
                for a, b in zip(offsets, offsets[1:])
                for state in self._best_path(scores[a:b])
            ],
            bool,
        )

    def refit(
        self, features: np.ndarray, is_content: np.ndarray, prior_strength: float = 1.0
    ) -> "LineCrf":
        """Fit a new model to labelled lines by maximising conditional likelihood, with this model as the prior.

        The lines are split into equal-length chains for vectorised scoring, and the last chain is padded by
        wrapping around to the start. Features that never occur in the lines keep this model's weights.
        """
        if not len(is_content):
            return self
        line_indices = np.resize(
            np.arange(len(is_content)),
            (-(-len(is_content) // _CHAIN_LINES), _CHAIN_LINES),
        ).T
        features, states = features[line_indices], is_content[line_indices].astype(int)
        transition_counts = np.bincount(
            (2 * states[:-1] + states[1:]).ravel(), minlength=4
        )
        observed = np.concatenate(
            [np.tensordot(states, features, 2), transition_counts]
        )
        prior = np.concatenate([self.weights, self.transitions.ravel()])

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = _from_vector(params).expectations(features)
            l2_grad = prior_strength * (params - prior)
            return (
                log_partition - observed @ params + l2_grad @ (params - prior) / 2,
                expected - observed + l2_grad,
            )

        return _from_vector(minimise(loss, prior))

    def expectations(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the log partition function and its gradient with the forward-backward algorithm.

        ``features`` has shape ``(lines, chains, features)``.
        """
        scores = features @ self.weights
        emissions = np.stack([np.zeros_like(scores), scores], axis=1)
        transitions = self.transitions[:, :, None]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for i in range(1, len(scores)):
            forward[i] += np.logaddexp.reduce(
                forward[i - 1][:, None] + transitions, axis=0
            )
            backward[-i - 1] = np.logaddexp.reduce(
                transitions + emissions[-i] + backward[-i], axis=1
            )
        log_partition = np.logaddexp.reduce(forward[-1], axis=0)
        p_content = np.exp(forward[:, 1] + backward[:, 1] - log_partition)
        p_pair = np.exp(
            forward[:-1, :, None]
            + transitions
            + (emissions + backward)[1:, None]
            - log_partition
        )
        return log_partition.sum(), np.concatenate(
            [np.tensordot(p_content, features, 2), p_pair.sum((0, 3)).ravel()]
        )

    def _best_path(self, scores: list[float]) -> list[bool]:
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            candidates_0 = (best_0 + trans_00, best_1 + trans_10)
            candidates_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append(
                (candidates_0[1] >= candidates_0[0], candidates_1[1] >= candidates_1[0])
            )
            best_0 = max(candidates_0)
            best_1 = max(candidates_1) + score
        path = [best_1 >= best_0]
        for prev_states in reversed(backpointers):
            path.append(prev_states[path[-1]])
        return path[::-1]


def _from_vector(params: np.ndarray) -> LineCrf:
    return LineCrf(params[:-4], params[-4:].reshape(2, 2))
