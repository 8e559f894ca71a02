"""Field extraction on random lines against Python's regex engine as a brute-force check.

With the ASCII flag, Python's \\d, \\w and \\s are the classes Spark's Java regex uses, and
both engines search leftmost-first with greedy backtracking. Line breaks are left out of the
alphabet, so ``$`` means the end of the line in both.
"""

import random
import re

from loglens.functions.patterns import STATUS_PATTERN, TIME_PATTERN
from loglens.operators import parsing
from tests.helpers import lines_df

# The host, request and size patterns in their plainest form; the library's are written for speed and for Java.
HOST_PATTERN = r"^(\S+\.\S{2,})\s"
REQUEST_PATTERN = r'"(\S+)\s(\S+)\s*(\S*)"'
CONTENT_SIZE_PATTERN = r"\s(\d+)$"

# Pieces of made-up log lines, valid and damaged, glued together at random.
PIECES = [
    "a.example.org", "10.0.0.1", "x.y", "...", "intranet", "H.EXAMPLE.NET.", "-", " ", "  ", "\t",
    "[05/Mar/2024:23:59:59 -0400]", "[05/MAR/2024:23:59:59 -0400]", "[05/Mar/2024:23:59:59 +0100]",
    "[5/Mar/2024:1:2:3 -0400]", '"', '"GET /a HTTP/1.0"', '"GET /a"', '"GET  /a HTTP/1.0"', '"-"',
    '"POST /x?q=1&r=%20 HTTP/1.1"', "200", "404", "5", "12345", "3000000000", "007", "日本", "ß",
    "alice", "/path", "[", "]", ":", "/", ".", 'x"y', '""',
]


def random_lines(n, seed=7):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        parts = [rng.choice(PIECES) for _ in range(rng.randint(0, 12))]
        out.append("".join(p if rng.random() < 0.5 else p + " " for p in parts))
    return out


def python_fields(line):
    def grab(pattern, group):
        m = re.search(pattern, line, re.ASCII)
        return m.group(group) if m else ""

    def number(pattern):
        text = grab(pattern, 1)
        return int(text) if text and int(text) <= 2147483647 else None

    return (
        grab(HOST_PATTERN, 1), grab(TIME_PATTERN, 1),
        grab(REQUEST_PATTERN, 1), grab(REQUEST_PATTERN, 2), grab(REQUEST_PATTERN, 3),
        number(STATUS_PATTERN), number(CONTENT_SIZE_PATTERN),
    )


def test_random_lines_match_python_regex(spark):
    lines = random_lines(3000)
    rows = parsing.parse_access_log(lines_df(spark, lines)).orderBy("line_no").collect()
    fields = ["host", "time", "method", "endpoint", "protocol", "status", "content_size"]
    mismatches = [(line, tuple(r[f] for f in fields), python_fields(line))
                  for line, r in zip(lines, rows) if tuple(r[f] for f in fields) != python_fields(line)]
    assert not mismatches, mismatches[:3]
