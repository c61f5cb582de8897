"""Secrets in documents: known patterns, and strings that their surroundings don't explain.

The patterns find assignments, access keys and long hexadecimal strings. Beyond
them, strings on both sides of a sensitive word are candidates. A candidate is compressed by
zstandard with a dictionary of common identifiers and the text around it; words,
names and repeated values cost few bytes then, while random keys stay
incompressible and are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.tables import slices

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Words that make the strings around them sensitive.
SENSITIVE = ("passw", "passphrase", "secret", "token", "apikey", "api_key", "api key", "credential", "private_key", "private key", "bearer", "authorization", "signature")
_CONTEXT = re.compile(f"(?:{'|'.join(SENSITIVE)})", re.IGNORECASE | re.ASCII)
#: Characters of the shortest string that can be novel.
LEAST_CHARS = 16
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_CHARS)
#: Characters on each side of a sensitive word that hold candidates, and of a candidate that may explain it.
SURROUNDINGS = 2_048
#: Marginal compressed bytes for each character, from which a string is reported. Random base64 takes 0.75, random hexadecimal 0.5.
NOVEL = 0.6

#: Identifiers that stand beside secrets in code and settings without being secret.
IDENTIFIERS = (
    "username password passwd secret token api_key apikey access_key_id secret_access_key client_id client_secret credential credentials "
    "authorization bearer basic signature private_key public_key certificate environment variable config settings properties default example "
    "placeholder your_password_here your-api-key changeme undefined null none true false function return const import export class string "
    "https http www com org localhost example.com abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)


def marginal_bytes(candidate: str, before: str, after: str) -> int:
    """Bytes that a string adds when its surroundings and common identifiers are known."""
    import zstandard

    known = f"{IDENTIFIERS} {after} {before}".encode("utf-8", "replace")
    primed = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                                      write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(primed.compress(candidate.encode())) - len(primed.compress(b""))


def is_novel(text: str, start: int, end: int) -> bool:
    """Whether what stands around a string leaves most of it unexplained."""
    cost = marginal_bytes(text[start:end], text[max(0, start - SURROUNDINGS) : start], text[end : end + SURROUNDINGS])
    return cost >= NOVEL * (end - start)


def spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end (exclusive, in code points) of every secret, in order."""
    lowered, found = text.lower(), []
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    if any(word in lowered for word in SENSITIVE):
        contexts = [m.span() for m in _CONTEXT.finditer(text)]
        known, ends = sorted((start, end) for start, _, end in found), []
        for start, end in known:
            ends.append(max(end, ends[-1] if ends else 0))
        before = after = 0
        # Candidates, sensitive words and known spans are all in order, so each list is walked through once.
        for m in _CANDIDATE.finditer(text):
            start, end = m.span()
            while before < len(contexts) and contexts[before][1] < start - SURROUNDINGS:
                before += 1
            if before == len(contexts):
                break
            while after < len(known) and known[after][0] < end:
                after += 1
            if contexts[before][0] > end + SURROUNDINGS or after and ends[after - 1] > start:
                continue
            if is_novel(text, start, end):
                found.append((start, "novel", end))
                continue
            # A key may be joined to the word that names it.
            inner = [c.span() for c in _CONTEXT.finditer(text, start, end)]
            for (_, low), (high, _) in zip([(0, start), *inner], [*inner, (end, 0)]) if inner else []:
                if high - low >= LEAST_CHARS and is_novel(text, low, high):
                    found.append((low, "novel", high))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` (array of ``start``, ``kind``, ``end``) for every document, whole texts.

    One row per input row, repeated ones too; null and empty texts have an empty
    array, and an empty table gives no rows.
    """
    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        for batch in slices(batches):
            found = [[dict(zip(("start", "kind", "end"), s)) for s in spans(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "found"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, found array<struct<start: long, kind: string, end: long>>")


def listed(found):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
