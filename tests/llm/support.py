"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import numpy as np

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "it's  we'll 'LL\n\n  tabs\tand\r\nends  ",
    "naïve\xa0 café \u2003 wide\u3000space\x85 \u2028x ß. é, 3×4.",
    "日本語のテキスト、句読点。 😀😀 emoji\u200d👩 ١٢٣ ½ \u0558's \U0003d000'll",
    "nul\x00byte \x1c\x1f controls \ufeff mark ▁piece <unk> <|endoftext|>",
    "..., !!! '' -- 12345 6.7 x-y_z",
]


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n_words))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def min_component_ids(ids, adjacency):
    """Return the minimum non-null ID in each row's connected component, given an adjacency matrix."""
    min_ids = np.array([np.inf if row_id is None else row_id for row_id in ids])
    while (
        min_ids
        != (
            updated_ids := np.minimum(
                min_ids, np.where(adjacency, min_ids, np.inf).min(axis=1)
            )
        )
    ).any():
        min_ids = updated_ids
    return [None if np.isinf(value) else int(value) for value in min_ids]


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
