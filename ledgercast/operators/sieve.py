"""Pre-filter join input with a blocked Bloom filter to drop unmatched rows before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.names import quote_all
from ledgercast.operators.relational import aggregate_by

# The filter is broadcast as 64-bit words. Once MAX_WORDS is reached, more keys only raise the false positive rate.
BLOOM_KEYS_PER_WORD = 6
MAX_WORDS = 1 << 20


def apply_bloom_filter(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Keep all rows matching ``keys``, plus some false positives. Rows with equal keys are kept or dropped together.

    ``n_keys`` is an estimate. ``df`` must contain the columns of ``keys``, with the same types, and is not shuffled.
    """
    key_hash = f"xxhash64({quote_all(keys.columns)})"
    n_words = min(n_keys // BLOOM_KEYS_PER_WORD + 1, MAX_WORDS)
    word_idx = f"pmod(shiftright({key_hash}, 18), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = aggregate_by(
        keys.selectExpr(f"{word_idx} AS _word", f"{bitmask} AS _bits"),
        ["_word"],
        _bits="bit_or(_bits)",
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_idx} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )
