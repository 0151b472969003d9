"""Tests for CSV parsing, using a character-by-character parser as the reference."""

import random

import pytest
from tests.support.plain_csv import parse_csv

NAMES = ["a", "b", "c"]
FIELDS = ["", '""', "x", " ", "\\", '"\\"', '","', '""""']
FIELDS += ['"1\n2"', '"\r\n\r\n"', '"\na,b,c\n"', "é😀"]
# Synthetic inputs; the last five are deliberately malformed.
HANDWRITTEN_CASES = [
    "h\n1,2,3",
    "h\r\n1,,\r\n\r\n,,\n",
    '\n\r\n"a header\nof two lines"\n1,2,3\n',
    "only a header",
    "h\n1,2\n",
    "h\n1,2,3,4\n",
    "h\n1,2,3\n \n",
    'h\n1,2,"3\n4,5,6\n7,8,9\n',
    '"h\n1,2,3\n',
]


def generate_random_csv(rng):
    records = (",".join(rng.choices(FIELDS, k=3)) for _ in range(rng.randrange(2, 25)))
    return "".join(record + rng.choice(["\n", "\r\n", "\n\n"]) for record in records)


def test_reference_parser_follows_csv_dialect():
    assert parse_csv('h\r\n,"","a""\r\n,b"\r\n\r\n', 3) == [[None, "", 'a"\r\n,b']]
    assert [parse_csv(text, 3) is None for text in HANDWRITTEN_CASES] == [False] * 4 + [
        True
    ] * 5
