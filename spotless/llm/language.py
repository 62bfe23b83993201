"""Tell a text's language by which language's sample compresses it best.

Each language gets a zstandard dictionary of raw sample text. A text is compressed
once with each; the smallest result names the language. Texts go in chunks, each
started from the dictionary alone, so a long text doesn't learn its own language
and every part of it counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 4000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_NO_LETTERS = bytes(x for x in range(128) if not chr(x).isalpha() and x != 32)
RESULT = "struct<lang:string,score:double,margin:double>"


@dataclass(frozen=True)
class Languages:
    """Sample text per language, the commonest language first."""

    names: tuple[str, ...]
    samples: tuple[bytes, ...]


def letters(text: str) -> bytes:
    """UTF-8 with A-Z lower-cased and without ASCII digits, marks and line ends."""
    return text.replace("\n", " ").encode("utf-8", "replace").translate(_LOWER, _NO_LETTERS)


class NoLanguages(ValueError):
    """There is no labelled text to learn from."""


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", documents: int = 1500, excerpt: int = 60, dictionary_bytes: int = 100_000
) -> Languages:
    """Gather a sample of each language from rows whose ``lang`` isn't NULL.

    Many short excerpts make a better dictionary than few long ones: a mislabelled
    text then costs little.

    The sample is bounded: from at most ``documents`` texts per language, chosen by
    hash, ``excerpt`` characters each, ``dictionary_bytes`` in all. The hash also decides
    where an excerpt begins, so a header that many texts share doesn't fill the sample. The
    driver and every task hold at most languages x ``dictionary_bytes``. Texts without
    a letter are left out and equal excerpts count once. Raises ValueError if no text is left.
    """
    known = labelled.select(F.col(lang).alias("l"), F.col(text).alias("t")).where(F.col("l").isNotNull() & F.col("t").rlike(r"\p{L}"))
    counts = {r["l"]: r["count"] for r in known.groupBy("l").count().collect()}
    if not counts:
        raise NoLanguages("no labelled text to learn languages from")
    names = sorted(counts, key=lambda x: (-counts[x], x))
    share = F.element_at(F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, 8 * documents / counts[n]))]), F.col("l"))
    draw = F.pmod(F.xxhash64("t"), F.lit(1_000_000))
    place = F.pmod(F.xxhash64("t", F.lit("place")), F.greatest(F.length("t") - excerpt, F.lit(0)) + 1) + 1
    few = known.where(draw < share * 1_000_000).select("l", F.substr("t", place.cast("int"), F.lit(excerpt)).alias("t"), draw.alias("d"))
    few = few.where(F.col("t").rlike(r"\p{L}")).groupBy("l", "t").agg(F.min("d").alias("d"))
    few = few.withColumn("k", F.row_number().over(Window.partitionBy("l").orderBy("d", "t"))).where(F.col("k") <= documents)
    texts: dict[str, list[str]] = {n: [] for n in names}
    for r in few.orderBy("l", "k").collect():
        texts[r["l"]].append(r["t"])
    return Languages(tuple(names), tuple(b" ".join(map(letters, texts[n]))[:dictionary_bytes] for n in names))


def language(text: Column | str, known: Languages) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``margin`` for each text.

    ``margin`` is how many bytes the second smallest result is larger than the
    smallest; ``score`` weighs all results by their excess. Equal sizes go to the
    language with more training texts. NULL and texts without a letter are ``und``
    with score and margin 0; so is every text if no language is known.
    """

    def tell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import zstandard as zstd

        # Languages share few long strings, so matches of three bytes must count.
        how = zstd.ZstdCompressionParameters.from_level(6, min_match=3, write_content_size=0, write_dict_id=0)
        encoders = []
        for sample in known.samples:
            words = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=how)
            encoders.append(zstd.ZstdCompressor(dict_data=words, compression_params=how).compress)
        for texts in batches:
            rows = []
            for value in texts:
                data = letters(value.as_py() or "")
                parts = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
                sizes = [sum(len(encode(p)) for p in parts) for encode in encoders]
                least = min(sizes)
                rest = sorted(sizes)[1:2] or [least]
                weight = sum(math.exp((least - s) / 4) for s in sizes)
                rows.append({"lang": known.names[sizes.index(least)], "score": 1 / weight, "margin": float(rest[0] - least)})
            yield pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]))

    text = F.col(text) if isinstance(text, str) else text
    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("margin"))
    if not known.names:
        return F.when(F.lit(True), none)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), arrow_udf(tell, RESULT)(text)).otherwise(none)


def in_known_language(docs: DataFrame, known: Languages, text: str = "text", min_margin: float = 1.0) -> DataFrame:
    """The documents whose language is told by at least ``min_margin`` bytes. Texts
    without a letter go; other columns stay as they are. With one known language every
    text with a letter stays."""
    found = docs.withColumn("_language", language(text, known))
    sure = F.col("_language.margin") >= (min_margin if len(known.names) > 1 else 0)
    return found.where((F.col("_language.lang") != "und") & sure).drop("_language")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    try:
        known = learn_languages(docs.where(~held_out))
    except NoLanguages:
        known = Languages((), ())
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", known).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.margin")
