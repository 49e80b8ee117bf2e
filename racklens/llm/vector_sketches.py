"""Quantized sketches of unit vectors for pruning distant pairs without false negatives.

A sketch stores each component in four bits. Its last byte holds an upper bound on the quantization
error: the distance between the vector and its normalized reconstruction. By the triangle
inequality, two reconstructions are no further apart than the original vectors plus both bounds.
"""

from math import sqrt

import numpy as np
import pyarrow as pa

from racklens.llm.arrays import flatten_text_bytes

# The largest absolute component of each vector maps to this quantization level.
_QUANTIZATION_STEPS = 7

# Resolution of the error bound. The maximum distance between unit vectors, 2, must fit in a byte.
_ERROR_UNIT = 1 / 127

_ROUNDING_TOLERANCE = 1e-6


def encode(vectors: np.ndarray) -> np.ndarray:
    """Encode a matrix of unit vectors as an array of `bytes`, with one sketch per row."""
    vectors = np.pad(vectors, [(0, 0), (0, vectors.shape[1] % 2)])
    quantized = np.rint(
        vectors / np.abs(vectors).max(axis=1, keepdims=True) * _QUANTIZATION_STEPS
    )
    errors = np.linalg.norm(vectors - _l2_normalize(quantized), axis=1, keepdims=True)
    high, low = np.hsplit(quantized + _QUANTIZATION_STEPS, 2)
    packed = np.hstack([high * 16 + low, np.ceil(errors / _ERROR_UNIT)]).astype(
        np.uint8
    )
    return np.fromiter(map(bytes, packed), object)


def cosine_candidate_mask(
    threshold: float, left: pa.Array, right: pa.Array
) -> np.ndarray:
    """Return a pairwise mask that is false only where cosine similarity is below `threshold`.

    All sketches must have the same length.
    """
    (left_vectors, left_errors), (right_vectors, right_errors) = _decode(left), _decode(
        right
    )
    max_dist = (
        sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE + left_errors[:, None]
    ) + right_errors
    return left_vectors @ right_vectors.T >= 1 - max_dist**2 / 2


def _decode(sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = flatten_text_bytes(sketches)[0].reshape(len(sketches), -1)
    quantized = (
        np.hstack(np.divmod(packed[:, :-1], 16)).astype(float) - _QUANTIZATION_STEPS
    )
    return _l2_normalize(quantized), packed[:, -1] * _ERROR_UNIT


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
