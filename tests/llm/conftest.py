import random

import pytest


@pytest.fixture
def prose():
    """Reproducible made-up text from a small vocabulary."""
    def write(seed: int, words: int, vocabulary: int = 400) -> str:
        pick = random.Random(seed)
        return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))

    return write
