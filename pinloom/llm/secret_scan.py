"""Finding secrets in texts: known shapes, and random strings by token efficiency.

A tokenizer's vocabulary holds what text is usually made of, so words take few
tokens and random strings take many. A string of letters and digits with fewer
characters per token than any language reaches is reported, unless it has the
form of a digest or identifier that is known to be harmless.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom.llm.common import documents, text_slices, tokenizer_file

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Known shapes, in the order in which kinds are listed: pattern, reported group, least length of that group.
SHAPES = {
    "assign": (
        re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        1,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"
ORDER = {kind: i for i, kind in enumerate([*SHAPES, RANDOM])}

#: Strings tested for token efficiency: keys and tokens are rarely shorter than 20 characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Random letters and digits reach 1.1 to 1.7 characters per token in this vocabulary, words 2 and more.
MAX_CHARS_PER_TOKEN = 1.75
#: Harmless: digests in hexadecimal (MD5, SHA-1, SHA-2), UUIDs and numbers.
KNOWN = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[0-9+/_=-]+)"
)
#: Strings that may be words or joined words. Only their letters are tested, as every joint takes a token.
WORDS = re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[+/_=-]+)*(?:[A-Z]?[a-z]+|[A-Z]+)[+/_=-]*")
LETTERS = re.compile(r"[A-Za-z]+")
#: Long words, also in capitals, reach 2.0 letters per token and more; 95 % of random strings in one case at most 1.9.
LEAST_LETTERS, MAX_LETTERS_PER_TOKEN = 20, 1.9


@functools.cache
def load_vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a string takes too many tokens to be made of words, and is not known to be harmless."""
    if KNOWN.fullmatch(string):
        return False
    if not WORDS.fullmatch(string):
        return len(string) <= MAX_CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(string))
    parts = LETTERS.findall(string)
    letters, tokens = sum(map(len, parts)), [len(vocabulary.encode_ordinary(x)) for x in parts]
    return letters >= LEAST_LETTERS and max(tokens) > 1 and letters <= MAX_LETTERS_PER_TOKEN * sum(tokens)


def find_secrets(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, in code points with the end exclusive.

    Known shapes are matched per kind, leftmost first and without overlap.
    Random strings are added where no known shape was found. Ordered by start,
    then by kind as listed.
    """
    spans = [
        (kind, m.start(), m.end())
        for kind, (pattern, group, least) in SHAPES.items()
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    known = list(spans)
    for m in CANDIDATE.finditer(text):
        s, e = m.span()
        if not any(a < e and s < b for _, a, b in known) and is_random(m[0], vocabulary):
            spans.append((RANDOM, s, e))
    return sorted(spans, key=lambda x: (x[1], ORDER[x[0]]))


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def scan_secrets(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its ``secrets``: an array of (kind, start, end).

    A null text counts as empty and has none. Columns other than the two named
    are not carried.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(vocabulary_file)
        for batch in batches:
            for part in text_slices(batch, text_column):
                found = [
                    [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t or "", vocabulary)]
                    for t in part.column(text_column).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part.column(id_column), pa.array(found, SPAN_TYPE)], [id_column, "secrets"])

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, secrets array<struct<kind:string,start:int,end:int>>"
    return docs.select(id_column, text_column).mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Per document: how many secrets of each known shape, a digest of their spans, and all spans as text."""
    found = scan_secrets(documents(spark, folder), vocabulary_file or tokenizer_file(VOCABULARY))
    known = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in SHAPES),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count(RANDOM).alias("n_random"),
    )
