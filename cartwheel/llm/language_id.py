"""Language identification by compression.

Each language has a dictionary of raw sample text. A text is compressed once
with each dictionary; the language whose dictionary leaves it smallest wins.
When two languages come out nearly equal, the text is marked as unsure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Label of texts without a letter.
UNDETERMINED = "und"
#: Bytes compressed at a time, so that a long text is measured by the dictionary and not by itself.
_PART = 2048
_LETTER = re.compile(r"[^\W\d_]")
_NO_WORD = re.compile(r"[\W\d_]+")


def _letters_only(text: str) -> str:
    """Lower-case words with single spaces: what tells languages apart, without layout and numbers."""
    return " " + _NO_WORD.sub(" ", text.lower()).strip() + " "


def fit_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", samples: int = 256, dictionary_bytes: int = 64 << 10) -> dict[str, bytes]:
    """Raw dictionary of each language, from a bounded sample of the labelled rows.

    samples: texts per language at most, those of least hash in so many hash
    buckets, so equal texts count once and no row order matters. Their words
    fill at most dictionary_bytes, an equal share of it each. Null texts and
    labels are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = rows.groupBy("lang", F.pmod("hash", F.lit(samples)).alias("bucket")).agg(F.min("hash").alias("hash")).select("lang", "hash")
    # One row per language and bucket, so the broadcast side has samples x languages rows.
    share = 4 * dictionary_bytes // samples
    found = rows.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", F.substring("text", 1, share).alias("text")).distinct().collect()
    out = {}
    for lang in sorted({row["lang"] for row in found}):
        texts = [_letters_only(row["text"]) for row in sorted(found, key=lambda r: r["hash"]) if row["lang"] == lang]
        out[lang] = "".join(texts).encode()[:dictionary_bytes]
    return out


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text", narrow: float = 0.02) -> DataFrame:
    """(doc_id, lang_pred, score, sure) from the whole text of every row.

    score: size under the runner-up's dictionary as a share of both sizes, 0.5
    when they tie (the first language by name wins) and 1 when only one
    language is known. sure: the best size is smaller by more than the share
    `narrow`. A text that is null or has no letter is `und`, with score 0.
    """
    if not dictionaries:
        raise ValueError("no language to choose from: the labelled rows hold none")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        # Matches from three bytes on, which short words need.
        method = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=15, chain_log=16, search_log=4, min_match=3, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False
        )
        coders = {}
        for lang, data in dictionaries.items():
            known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=method)
            coders[lang] = zstandard.ZstdCompressor(dict_data=known, compression_params=method).compress
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py()
                if not text or not _LETTER.search(text):
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                data = _letters_only(text).encode()
                parts = [data[k : k + _PART] for k in range(0, len(data), _PART)]
                (best, lang), *others = sorted((sum(map(len, map(compress, parts))), lang) for lang, compress in coders.items())
                second = others[0][0] if others else None
                rows.append((lang, second / (best + second) if others else 1.0, not others or second - best > narrow * second))
            lang, score, sure = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())], ["doc_id", "lang_pred", "score", "sure"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(identify, "doc_id long, lang_pred string, score double, sure boolean")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed quarter, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dictionaries = fit_dictionaries(docs.where(~held_out()))
    return identify_languages(docs, dictionaries).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "sure")
