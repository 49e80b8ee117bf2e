"""Brute-force reference for periodic run detection, and a generator of repetitive test data."""

import hashlib
import random
import re
from collections.abc import Sequence

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_repetitive_words(seed: int) -> list[str]:
    """Generate single-letter words with full, partial and nested phrase repetitions."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(1, 12)):
        words += rng.choices("abcdefgh"[: rng.randint(2, 8)], k=rng.randint(0, 6))
        phrase = words[-rng.randint(1, 25) :]
        words += (phrase * 20)[: rng.randint(0, 30)]
    return words


def reference_runs(words: Sequence, min_length: int) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each run by trying every period."""
    word_ids = np.unique(list(words), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        is_run = ends + period - starts >= max(min_length, 2 * period)
        for start, end in zip(starts[is_run].tolist(), ends[is_run].tolist()):
            periods.setdefault((start, end + period - start), period)
    runs = [(*span, period) for span, period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_summary(words: Sequence[str], min_length: int = 12) -> tuple:
    """Return the expected `summarize_runs` row, without the ID column."""
    runs = reference_runs(words, min_length)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    deduped_text = " ".join(word for i, word in enumerate(words) if i not in dropped)
    runs_csv = "".join(",".join(map(str, run)) + "\n" for run in runs)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        len(runs),
        *longest_stats,
        *(hashlib.sha256(t.encode()).hexdigest() for t in (runs_csv, deduped_text)),
    )
