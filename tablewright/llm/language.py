"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Mapping
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from tablewright.llm.arrays import as_bytes, map_texts
from tablewright.llm.tables import select_id_and_text, sanitize_text
from tablewright.runtime import collect_bounded, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500
_SLOTS_PER_EXCERPT = 4
# The compressor matches sequences of at least four bytes, so punctuation and digits between words would break matches.
_NON_LETTER_BYTES = bytes(code for code in range(33, 127) if not chr(code).isalpha())
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Compress long texts in frames so that back-references into the text itself do not outweigh the dictionary.
_FRAME_BYTES = 8192
# Frames that barely compress are stored raw. Compressible padding avoids this, so short texts can still be classified.
_PADDING = b" " * 64


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return [
        text.translate(_WHITESPACE_TABLE, _NON_LETTER_BYTES).replace(b"  ", b" ")
        for text in as_bytes(pc.utf8_lower(texts))
    ]


def fit_dictionaries(
    labelled: DataFrame, max_excerpts: int = 320, excerpt_chars: int = 400
) -> dict[str, bytes]:
    """Build a raw-content compression dictionary from `text` for each value of `lang`.

    Each dictionary is a bounded sample: the middle `excerpt_chars` characters of at most `max_excerpts` texts,
    sampled by content hash so that duplicates count once. Rows with a null language or no letters are ignored.
    More than `MAX_LANGUAGES` languages raise an error, which bounds the data broadcast to tasks.
    """
    valid_docs = labelled.select(col("lang").cast("string"), sanitize_text())
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    excerpt_start = (
        greatest(lit(0), (length("text") - excerpt_chars) / 2).cast("int") + 1
    )
    excerpts = valid_docs.select(
        "lang", substring("text", excerpt_start, excerpt_chars).alias("excerpt")
    )
    excerpts = excerpts.withColumn("draw", xxhash64("excerpt"))
    # Shuffle only the minimum hash per bucket to select the sample. A second scan fetches the sampled excerpts.
    n_buckets = _SLOTS_PER_EXCERPT * max_excerpts
    min_hashes = (
        excerpts.groupBy("lang", pmod("draw", n_buckets))
        .agg(F.min("draw").alias("draw"))
        .select("lang", "draw")
    )
    sorted_hashes = sorted(
        collect_bounded(min_hashes, MAX_LANGUAGES * n_buckets, "dictionary excerpts")
    )
    sampled_hashes = [
        row
        for _, group in groupby(sorted_hashes, lambda row: row.lang)
        for row in islice(group, max_excerpts)
    ]
    sample_keys = broadcast(
        create_local_df(labelled.sparkSession, sampled_hashes, "lang string, draw long")
    )
    samples: dict[str, list[str]] = {}
    for lang, _, excerpt in sorted(
        excerpts.join(sample_keys, ["lang", "draw"], "left_semi").distinct().collect()
    ):
        samples.setdefault(lang, []).append(excerpt)
    if len(samples) > MAX_LANGUAGES:
        raise ValueError(
            f"Expected at most {MAX_LANGUAGES} languages, found {len(samples)}."
        )
    return {
        lang: b" ".join(_normalize_texts(pa.array(texts)))
        for lang, texts in samples.items()
    }


def _compressed_sizes(texts: list[bytes], dictionary: bytes, level: int) -> list[int]:
    params = zstandard.ZstdCompressionParameters.from_level(
        level, dict_size=len(dictionary), min_match=4
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return [
        sum(
            len(compress(b" " + text[offset : offset + _FRAME_BYTES] + _PADDING))
            for offset in range(0, len(text), _FRAME_BYTES)
        )
        for text in texts
    ]


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 5,
) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `best_language`, `margin`, `rejected` and `language`.

    The full text is compressed with each zstandard dictionary, ignoring case and ASCII punctuation and digits.
    `best_language` has the smallest compressed size, with ties broken by name. `margin`, from 0 to 1, is the fraction
    of bytes saved over the runner-up, or 1 if there is none. Predictions below `min_margin` are rejected, and
    `language` is `und`. If a text is null or has no letters, or there are no dictionaries, both language columns are
    `und` and the margin is 0. Each input row produces one output row regardless of its id; other columns are ignored.
    """
    languages = np.array([*sorted(dictionaries), UNDETERMINED], object)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages[:-1]]
    )

    def predict_batch(texts: pa.Array) -> list:
        if len(languages) == 1:
            return [np.repeat(languages, len(texts)), np.zeros(len(texts))]
        normalized = _normalize_texts(texts)
        sizes = np.array(
            [
                _compressed_sizes(normalized, dictionary, level)
                for dictionary in broadcast_dicts.value
            ],
            float,
        )
        best_size, second_size = np.sort(
            np.vstack([sizes, np.full(len(texts), np.inf)]), axis=0
        )[:2]
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return [
            languages[np.where(has_letters, sizes.argmin(axis=0), -1)],
            has_letters * (1 - best_size / np.maximum(second_size, 1)),
        ]

    predictions = map_texts(
        select_id_and_text(docs), predict_batch, "best_language string, margin double"
    )
    rejected = (col("margin") < min_margin) | (col("best_language") == UNDETERMINED)
    language = when(rejected, UNDETERMINED).otherwise(col("best_language"))
    return predictions.withColumns({"rejected": rejected, "language": language})
