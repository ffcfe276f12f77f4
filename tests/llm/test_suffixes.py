"""Suffix arrays against plain sorting."""

import random

import numpy as np
import pytest

from touchline.llm.suffixes import repeated_starts, suffix_array


def texts():
    rng = random.Random(5)
    yield from (b"", b"a", b"aaaaaaa", b"abababab", b"mississippi", bytes(range(256)), bytes(reversed(range(256))), b"\x00\xff" * 40)
    for letters in (1, 2, 3, 20):
        for _ in range(60):
            word = bytes(rng.randrange(97, 97 + letters) for _ in range(rng.randrange(1, 30)))
            other = bytes(rng.randrange(97, 97 + letters) for _ in range(rng.randrange(1, 60)))
            yield word + other + word * rng.randrange(3) + other[5:]


def test_order_and_repeats_equal_plain_sorting():
    for text in texts():
        data = np.frombuffer(text, np.uint8)
        assert suffix_array(data).tolist() == sorted(range(len(text)), key=lambda i: text[i:]), text
        for length in (1, 3, 9):
            parts = [text[i : i + length] for i in range(len(text) - length + 1)]
            expected = [parts.count(part) > 1 for part in parts] + [False] * min(length - 1, len(text))
            assert repeated_starts(data, length).tolist() == expected, (text, length)


@pytest.mark.parametrize("unit", [b"ab", b"x", b"some longer words that come again, "])
def test_long_periodic_text(unit):
    text = (unit * 3000)[:3000]
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
