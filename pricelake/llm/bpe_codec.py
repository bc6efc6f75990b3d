"""BPE encoding and decoding with chunk reuse.

Texts are cut where a rolling hash of the last 16 bytes has a given value, so
equal passages in different texts yield equal chunks wherever they stand.
A chunk that several texts share is encoded once, from its first to its last
white space.  What lies outside, at the joins of two chunks, is repaired: the
bytes around the cut are widened to the nearest white space on both sides and
encoded again, which gives exactly the tokens of the whole text, as no token
spans white space.

Works with tokenizers of the ``tokenizers`` library whose splitting drops white
space.  Edge cases: a NULL or empty text has no tokens; repeated rows are encoded
once and returned as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm.text import materialize, read_documents

TOKENIZER_FILE = "word_bpe_49k.json"
MEAN_CHUNK, LEAST_CHUNK = 2048, 512
MAX_REMEMBERED = 400_000
# Characters whose folding or class may differ between libraries, and starts of special tokens.
UNUSUAL = regex.compile(r"[^\t-\r\x20-\x7e¡-įı-ɀ‐-‧€]|<\|")


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of a text: where the rolling hash says so, at least ``LEAST_CHUNK`` bytes apart."""
    ends, last = [], 0
    if len(data) > LEAST_CHUNK:
        h = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
        factor = 0x9E3779B1
        for width in (1, 2, 4, 8):
            h[width:] += h[:-width] * np.uint32(factor)
            factor = factor * factor % 2**32
        for i in np.flatnonzero(h >> np.uint32(12) & np.uint32(MEAN_CHUNK - 1) == 7).tolist():
            if i + 1 - last >= LEAST_CHUNK and len(data) - i > LEAST_CHUNK:
                ends.append(last := i + 1)
    return [*ends, len(data)]


class Codec(dict):
    """Encodes bytes to packed ids and back; remembers the ids of words it has met."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.names = [self.tokenizer.id_to_token(i) for i in range(size)]
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall

    def __missing__(self, word: str) -> bytes:
        ids = [t.id for piece, _ in self.byte_level.pre_tokenize_str(word) for t in self.tokenizer.model.tokenize(piece)]
        packed = np.array(ids, self.dtype).tobytes()
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = packed
        return packed

    def encode(self, data: bytes) -> bytes:
        """Packed ids; the library splits texts with unusual characters or special tokens itself."""
        if not data:
            return b""
        text = data.decode()
        if UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        return b"".join(map(self.__getitem__, self.split(text.lower())))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings with spaces between, as a tokenizer without a decoder gives them."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def codec(tokenizer_json: str) -> Codec:
    """One codec for each Python worker."""
    return Codec(tokenizer_json)


def chunk_name(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def chunks_of(data: bytes) -> Iterator[bytes]:
    start = 0
    for end in cut_points(data):
        yield data[start:end]
        start = end


def text_chunks(docs: DataFrame) -> DataFrame:
    """The digests of the chunks of every text: ``text_key`` and ``chunk``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(key, chunk_name(piece)) for key, data in zip(batch["text_key"], batch["data"]) for piece in chunks_of(data)}
            yield pd.DataFrame(list(rows), columns=["text_key", "chunk"])

    return docs.select("text_key", F.col("text").cast("binary").alias("data")).mapInPandas(cut, "text_key binary, chunk binary")


@F.pandas_udf(T.BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """The texts in compressed form, for their way between executors."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=3).compress
    return pd.Series([pack(t.encode()) for t in texts], dtype=object)


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Every distinct text with what other texts share with it: ``text_key``, ``data`` and ``shared``.

    ``docs`` has ``text_key`` and ``text``.  A chunk that several texts hold is
    encoded once, beside the first of them, and its ids go to all of them in
    ``shared``.  All other chunks stay in their text, which is encoded where it
    lies, so each distinct text crosses the network once.
    """
    table = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        unpack, pack = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor(level=1).compress
        own = codec(table.value)
        for batch in batches:
            rows = []
            for text, names in zip(batch["data"], batch["names"]):
                wanted = set(names)
                for data in chunks_of(unpack(text)):
                    name = chunk_name(data)
                    if name not in wanted:
                        continue
                    wanted.remove(name)
                    found = [i for i in (data.find(b" "), data.find(b"\n")) if i >= 0]
                    if found:
                        first, last = min(found), max(data.rfind(b" "), data.rfind(b"\n"))
                        rows.append((name, data[:first], pack(own.encode(data[first:last])), data[last:]))
                    else:
                        rows.append((name, data, None, None))
            yield pd.DataFrame(rows, columns=["chunk", "head", "ids", "tail"])

    chunks = materialize(text_chunks(docs).distinct(), "bpe_codec")
    holders = chunks.groupBy("chunk").agg(F.min("text_key").alias("first_key"), F.count("*").alias("n")).where("n > 1")
    uses = chunks.join(holders.select("chunk"), "chunk")
    first = holders.groupBy(F.col("first_key").alias("text_key")).agg(F.collect_list("chunk").alias("names"))
    # The filter, which an inner join would add on its side only, makes both uses of the table share one shuffle.
    keyed = docs.where(F.col("text_key").isNotNull())
    texts = keyed.select("text_key", packed("text").alias("data")).groupBy("text_key").agg(F.min("data").alias("data"))
    encoded = texts.join(first, "text_key").select("data", "names").mapInPandas(
        encode, "chunk binary, head binary, ids binary, tail binary"
    )
    shared = uses.join(encoded, "chunk").groupBy("text_key").agg(
        F.collect_list(F.struct("chunk", "head", "ids", "tail")).alias("shared")
    )
    return texts.join(shared, "text_key", "left")


def joined_ids(text: bytes, shared: Sequence | None, own: Codec, unpack) -> np.ndarray:
    """The ids of a whole text: those of shared chunks as given, the rest and all joins encoded here."""
    data = unpack(text)
    if shared is None:
        return np.frombuffer(own.encode(data), own.dtype)
    known = {bytes(s["chunk"]): s for s in shared if s["ids"] is not None}
    out, open_end = [], b""
    for piece in chunks_of(data):
        found = known.get(chunk_name(piece))
        if found is None:
            open_end += piece
        else:
            out += [own.encode(open_end + found["head"]), unpack(found["ids"])]
            open_end = found["tail"]
    return np.frombuffer(b"".join([*out, own.encode(open_end)]), own.dtype)


def with_text_key(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` with the input columns, ``text`` without NULL, and its digest ``text_key``."""
    full = F.coalesce(docs[text], F.lit(""))
    return docs.select(F.struct("*").alias("row"), full.alias("text"), F.unhex(F.md5(full.cast("binary"))).alias("text_key"))


def join_encoded(keys: DataFrame, result: DataFrame) -> DataFrame:
    """Give each row the result of its text; both sides are plain tables, so a frequent text can be split."""
    return keys.join(materialize(result, "bpe_codec"), "text_key").drop("text_key")


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """The documents with their token ids in a column ``to``, which replaces one of that name."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    table = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        import zstandard

        own, unpack = codec(table.value), zstandard.ZstdDecompressor().decompress
        for batch in texts:
            yield pd.Series([joined_ids(*row, own, unpack).astype(np.int32) for row in zip(*batch)], dtype=object)

    keyed = with_text_key(docs, text)
    result = encode_texts(keyed, tokenizer_json).select("text_key", ids("data", "shared").alias("ids"))
    rows = [F.col("row")[c].alias(c) for c in docs.columns if c != to]
    return join_encoded(keyed.select("row", "text_key"), result).select(*rows, F.col("ids").alias(to))


def text_digests(data: Column, shared: Column, spark: SparkSession, tokenizer_json: str) -> Column:
    """Number of tokens, digest of the ids, and digest of the text decoded from them."""
    table = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        import zstandard

        own, unpack = codec(table.value), zstandard.ZstdDecompressor().decompress
        for batch in texts:
            rows = []
            for row in zip(*batch):
                found = joined_ids(*row, own, unpack)
                decoded = own.decode(found).encode()
                rows.append(
                    (len(found), hashlib.sha256(found.astype("<u4")).hexdigest(), hashlib.sha256(decoded).hexdigest())
                )
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(data, shared)


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, ids digest and round-trip digest of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    keyed = with_text_key(read_documents(spark, data_dir, "doc_id", "text"))
    digests = text_digests(F.col("data"), F.col("shared"), spark, tokenizer_json).alias("digest")
    result = encode_texts(keyed, tokenizer_json).select("text_key", digests).select("text_key", "digest.*")
    return join_encoded(keyed.select("row.doc_id", "text_key"), result)
