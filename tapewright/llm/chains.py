"""Vectorised forward-backward algorithm for batches of linear chains.

Arrays have shape (labels, positions), with the chains concatenated along the position axis.
"""

import numpy as np

_LANE_LENGTH = 128


def forward_backward(
    emissions: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the incoming forward and backward messages at each position.

    `emissions` and `transitions` are positive potentials, not log potentials. A position's
    posterior is proportional to its emissions times both messages, and a chain's partition
    function is the product of the column sums of emissions times forward messages.
    """
    is_last = np.roll(is_first, -1)
    forward = _compute_messages(emissions, is_first, transitions.T)
    return (
        forward,
        _compute_messages(emissions[:, ::-1], is_last[::-1], transitions)[:, ::-1],
    )


def _compute_messages(
    emissions: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute messages over fixed-length lanes in parallel, regardless of chain length.

    Each lane depends on the previous lane's outgoing message, so the sweep repeats until it
    converges. The influence of earlier positions decays quickly, so this typically happens early
    in the second sweep.
    """
    num_labels, length = emissions.shape
    padding = -length % _LANE_LENGTH
    num_lanes = (length + padding) // _LANE_LENGTH
    padded = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    emissions_by_step = (
        padded.reshape(num_labels, num_lanes, _LANE_LENGTH).transpose(2, 0, 1).copy()
    )
    reset_mask = (
        np.append(is_first, np.ones(padding, bool))
        .reshape(num_lanes, _LANE_LENGTH)
        .T.copy()
    )
    messages = np.zeros_like(emissions_by_step)
    message = np.ones_like(emissions_by_step[0])
    tolerance = 100 * np.finfo(emissions.dtype).eps
    while True:
        for step in range(_LANE_LENGTH):
            message[:, reset_mask[step]] = 1
            if not (np.abs(message - messages[step]) > tolerance * message).any():
                return messages.transpose(1, 2, 0).reshape(
                    num_labels, num_lanes * _LANE_LENGTH
                )[:, :length]
            messages[step] = message
            belief = message * emissions_by_step[step]
            message = transitions @ (belief / belief.sum(axis=0))
        message = np.roll(message, 1, axis=1)
