"""Scan a JSON chunk for quotes, brackets and commas. It must not start inside an escape sequence."""

from collections.abc import Iterator

import numpy as np

_IS_STRUCTURAL_CHAR = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_DELTAS = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])


def effect(chunk: bytes) -> dict[str, int]:
    """Return the chunk's number of unescaped `quotes` and its net change in nesting depth.

    The change depends on whether the chunk starts `outside` or `inside` a string, so return both.
    """
    _, chars, after_odd_quotes = _find_structural_chars(chunk)
    return {
        "quotes": np.count_nonzero(chars == ord('"')),
        "outside": _DEPTH_DELTAS[chars[~after_odd_quotes]].sum(),
        "inside": _DEPTH_DELTAS[chars[after_odd_quotes]].sum(),
    }


def split_chunk(chunk: bytes, in_string: bool, depth: int) -> Iterator[dict]:
    """Split a chunk with a known start state at up to four commas, dropping those commas.

    The split points are the first and last comma at depth 1, and the first and last at depth 1 or
    2. This keeps the boundary fragments short, and keeps any fragment adjacent to a depth-2 split
    within one top-level item. A fragment's `start_depth` and `end_depth` are the depths of its
    split points, or None at a chunk boundary.
    """
    offsets, chars, after_odd_quotes = _find_structural_chars(chunk)
    is_outside_string = after_odd_quotes == in_string
    depths = depth + np.cumsum(_DEPTH_DELTAS[chars] * is_outside_string)
    commas = np.flatnonzero(
        is_outside_string & (chars == ord(",")) & (depths >= 1) & (depths <= 2)
    )
    outer_commas = commas[depths[commas] == 1]
    splits = np.unique(
        np.concatenate([commas[:1], outer_commas[:1], outer_commas[-1:], commas[-1:]])
    )

    bounds = [-1, *offsets[splits], len(chunk)]
    bound_depths = [None, *depths[splits].tolist(), None]
    for index in range(len(splits) + 1):
        yield {
            "start_depth": bound_depths[index],
            "end_depth": bound_depths[index + 1],
            "content": chunk[bounds[index] + 1 : bounds[index + 1]],
        }


def _find_structural_chars(chunk: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    masked = chunk.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(np.frombuffer(masked.translate(_IS_STRUCTURAL_CHAR), bool))
    chars = np.frombuffer(masked, np.uint8)[offsets]
    return offsets, chars, np.logical_xor.accumulate(chars == ord('"'))
