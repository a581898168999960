"""Finding credentials in texts.

An Aho-Corasick automaton runs over each text once and reports where a keyword
begins. Only there is the regular expression of that kind tried, anchored at the
keyword. Tokens that carry a checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kind: keywords in lower case, the pattern from the keyword on, and the least
# length of its last group (of the whole match without one).
KINDS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE), 12),
    "access": (("akia",), re.compile("AKIA[A-Z0-9]+"), 18),
    "hex": ((), re.compile("[0-9a-f]{16,}"), 16),
    # Published token formats whose last six characters are a checksum of those before.
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile("gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 36),
    "npm": (("npm_",), re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 36),
}
CHECKED = {"github", "npm"}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: str) -> str:
    """CRC-32 of a token's random part in base 62, six characters."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = BASE62[digit] + out
    return out


@lru_cache(maxsize=1)
def keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (words, _, _) in KINDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of KINDS.

    Positions count code points, the end is exclusive. Matches of one kind don't
    overlap: the leftmost wins, also over a later one if it is itself too short.
    """
    text = text or ""
    found = [(m.start(), m.end(), "hex") for m in KINDS["hex"][1].finditer(text)]
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # a to z only
    starts = sorted((end - length + 1, kind) for end, (kind, length) in keywords().iter(lowered))
    free = dict.fromkeys(KINDS, 0)
    for start, kind in starts:
        if start < free[kind] or not (match := KINDS[kind][1].match(text, start)):
            continue
        free[kind] = match.end()
        last = match[match.lastindex or 0]
        if len(last) >= KINDS[kind][2] and (kind not in CHECKED or checksum(last[:-6]) == last[-6:]):
            found.append((start, match.end(), kind))
    rank = list(KINDS)
    return sorted(found, key=lambda span: (span[0], rank.index(span[2]), span[1]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Every row's doc_id and ``found``, an array of (start, end, kind).

    A null or empty text has none. Other columns are not used.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "found": spans}, columns=["doc_id", "found"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        scan, "doc_id bigint, found array<struct<start: bigint, end: bigint, kind: string>>")


