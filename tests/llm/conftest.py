from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def prose():
    """Makes invented sentences from a fixed word list; the same seed gives the same text."""
    def make(seed: int, words: int) -> str:
        rng = random.Random(seed)
        vocabulary = [a + b for a in ("ba", "re", "to", "ni", "sul", "mor") for b in ("lan", "ti", "", "ver", "so", "dek")]
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".", ".\nOn"]) for _ in range(words))
    return make
