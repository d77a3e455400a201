"""Secret scanning: fixed credential patterns, plus strings that compression can't explain.

The second part needs no pattern for the secret itself. Near a word such as
``auth`` or ``private_key``, a long unbroken string is compressed together with
its surroundings by zstandard, primed with a dictionary of common identifiers.
The bytes it adds say how novel it is: names and prose repeat what the
surroundings and the dictionary hold, while random keys add almost their length.
"""

import re
import string
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGNED_HINTS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")

#: Words near which a string may be a credential.
SENSITIVE_WORDS = ("auth", "bearer", "cookie", "credential", "passphrase", "password", "passwd", "private", "secret", "signature", "token", "api_key", "apikey", "access_key")
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.IGNORECASE | re.ASCII)
SHORTEST = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
#: What follows a sensitive word in the same identifier.
NAME_REST = re.compile(r"[A-Za-z0-9_]*")

#: Identifiers and words that code and configuration around credentials use; they prime the compressor.
IDENTIFIERS = (
    "access account address admin application authorization backend bearer bucket certificate channel client "
    "cluster config connection container content context cookie credential customer database default deployment "
    "description development directory document endpoint environment example expression filename frontend function "
    "generator hostname identifier implementation information instance integration interface internal language "
    "location management message middleware namespace notification organization parameter passphrase password "
    "permission platform private processor production profile project property protocol provider public repository "
    "request resource response schedule secret security server service session signature storage subscription "
    "template timestamp token transaction username validation variable version workspace"
)

KIND_ORDER = ("assign", "access", "hex", "novel")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    words = IDENTIFIERS.split()
    joined = " ".join(words + [f"{a}_{b}" for a, b in zip(words, words[1:], strict=False)])
    primed = zstandard.ZstdCompressionDict(joined.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_checksum=False)


def marginal_bytes(before: str, candidate: str, after: str) -> int:
    """Compressed bytes that ``candidate`` adds to its surroundings."""
    size = lambda text: len(_compressor().compress(text.encode()))
    return size(before + after + candidate) - size(before + after)


def novel_spans(text: str, reach: int, surroundings: int, novelty: float) -> list[tuple[str, int, int]]:
    """Strings near a sensitive word whose marginal bytes reach ``novelty`` of their length.

    Every long string is tested that starts within ``reach`` characters after the
    identifier that holds the word. So is the rest of that identifier, unless it
    is letters of one case, as in ``authorization_header``. A string that is not
    novel as a whole may be a name joined to its value: then the part after the
    name is tested too.
    """
    found, seen = [], set()
    named = plain = searched = -1
    for word in SENSITIVE.finditer(text):
        if word.end() > named:
            # A new identifier: where it ends, and from where on it is letters of one case.
            rest = NAME_REST.match(text, word.end())
            named = rest.end()
            plain = word.end() + min(len(rest[0].rstrip(letters + "_")) for letters in (string.ascii_lowercase, string.ascii_uppercase))
        begin = named if word.end() >= plain else word.end()
        if begin == searched:
            continue
        searched = begin
        for candidate in CANDIDATE.finditer(text, begin, named + reach + SHORTEST - 1):
            if candidate.start() in seen:
                continue
            end = CANDIDATE.match(text, candidate.start()).end()
            for start in (candidate.start(), named, text.find("=", candidate.start(), end) + 1):
                if start < candidate.start() or end - start < SHORTEST or start in seen:
                    continue
                seen.add(start)
                added = marginal_bytes(text[max(0, start - surroundings) : start], text[start:end], text[end : end + surroundings])
                if added >= novelty * (end - start):
                    found.append(("novel", start, end))
                    break
    return found


def find_secrets(text: str | None, reach: int = 80, surroundings: int = 400, novelty: float = 0.6) -> list[tuple[str, int, int]]:
    """All (kind, start, end) spans of a text in characters, end exclusive, by start and then kind."""
    if not text:
        return []
    spans = [("hex", m.start(), m.end()) for m in HEX_RUN.finditer(text)]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 18]
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGNED_HINTS):
        spans += [("assign", m.start(), m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if any(word in lowered for word in SENSITIVE_WORDS):
        spans += novel_spans(text, reach, surroundings, novelty)
    return sorted(spans, key=lambda span: (span[1], KIND_ORDER.index(span[0])))


def secret_spans(text: Column, reach: int = 80, surroundings: int = 400, novelty: float = 0.6) -> Column:
    """The spans of ``find_secrets`` as an array of (kind, start, end); empty for null text."""

    @F.arrow_udf(SPAN_TYPE)
    def scan(batch: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rows = (find_secrets(value.as_py(), reach, surroundings, novelty) for value in batch)
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in rows], kind)

    return scan(text)


def masked(text: str, mask: str) -> str:
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(text: Column, mask: str = "[secret]") -> Column:
    """``text`` with every secret replaced; overlapping spans become one mask. Null text stays null.

    Finds and replaces in one pass, so that a task needs one Python worker, not two.
    """

    @F.arrow_udf("string")
    def hide(batch: pa.Array) -> pa.Array:
        return pa.array([text and masked(text, mask) for text in (value.as_py() for value in batch)], pa.string())

    return hide(text)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and its ``spans``. Other columns of ``docs`` don't matter."""
    return docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("spans"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many credentials of each fixed kind it holds, and where all findings are."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != "novel")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
